SELECT
    if(isodow(bought) >= 6, 'Weekend', 'Weekday') AS day_type,
    dayname(bought) AS day_name,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(gross)::DECIMAL(20, 2) AS revenue,
    ((sum(gross) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    (
        orders * 100000 // (SELECT count(DISTINCT order_id) FROM live_items) * 0.001
    )::DECIMAL(20, 2) AS pct_of_total_orders
FROM live_items
WHERE bought IS NOT NULL
GROUP BY day_type, day_name
