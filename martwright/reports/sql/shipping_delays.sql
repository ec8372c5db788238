SELECT
    (arrived - promised)::INT AS days_late,
    count(DISTINCT order_id) AS orders_delayed_by_x_days,
    count(*) AS items,
    ((sum(gross) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    sum(gross)::DECIMAL(20, 2) AS total_revenue_at_risk
FROM sold_items
WHERE arrived > promised
GROUP BY ALL
