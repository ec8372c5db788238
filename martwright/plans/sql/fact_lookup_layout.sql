SELECT
    table_name,
    purchase_date_key // 100 AS purchase_month,
    count(*) AS row_count,
    count(DISTINCT customer_key) AS customers,
    min(purchase_date_key) AS first_date_key,
    max(purchase_date_key) AS last_date_key,
    sum(gross)::DECIMAL(20, 2) AS total_amount
FROM (
    SELECT 'fact_order_items' AS table_name, purchase_date_key, customer_key, gross FROM sold_items
    UNION ALL
    SELECT 'fact_order_payments', purchase_date_key, customer_key, payment_value FROM fact_order_payments
)
GROUP BY ALL
