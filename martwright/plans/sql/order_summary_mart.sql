WITH lines AS (
    SELECT order_id, customer_key, purchase_date_key, product_key, seller_key, gross FROM sold_items
    UNION ALL BY NAME
    SELECT * FROM fact_order_payments
)
SELECT
    order_id, customer_key, purchase_date_key,
    count(gross) AS item_count,
    count(DISTINCT product_key) AS product_count,
    count(DISTINCT seller_key) AS seller_count,
    sum(gross)::DECIMAL(20, 2) AS items_total,
    count(payment_value) AS payment_count,
    sum(payment_value)::DECIMAL(20, 2) AS payments_total,
    first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS main_payment_type
FROM lines
GROUP BY ALL
