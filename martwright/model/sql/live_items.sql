-- The items that count as sales.
SELECT * FROM sold_items WHERE order_status != 'cancelled'
