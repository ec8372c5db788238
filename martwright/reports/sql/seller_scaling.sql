SELECT
    seller_id, seller_city, seller_state, total_orders, total_items_sold,
    (total_items_sold * 1000 // total_orders * 0.001)::DECIMAL(20, 2) AS avg_items_per_order,
    total_revenue, avg_order_value, avg_item_price
FROM seller_sales
