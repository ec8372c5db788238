SELECT
    customer_id, customer_city, customer_state,
    count(DISTINCT order_id) AS total_orders,
    sum(gross)::DECIMAL(20, 2) AS lifetime_value,
    ((sum(gross) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    max(bought) AS last_purchase_date
FROM live_items
JOIN dim_customers ON customer_id = customer_key
WHERE bought IS NOT NULL
GROUP BY ALL
ORDER BY lifetime_value DESC, customer_id
LIMIT 100
