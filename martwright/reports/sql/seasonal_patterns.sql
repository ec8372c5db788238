WITH periods (period_type, period_label, period_number, order_id, gross) AS (
    SELECT 'by_day_of_week', dayname(bought), NULL, order_id, gross FROM live_items
    UNION ALL
    SELECT 'by_month', monthname(bought), month(bought)::INT, order_id, gross FROM live_items
    UNION ALL
    SELECT 'by_quarter', 'Q' || quarter(bought) || ' ' || year(bought), quarter(bought)::INT, order_id, gross
    FROM live_items
)
SELECT
    period_type, period_label, period_number,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(gross)::DECIMAL(20, 2) AS revenue,
    ((sum(gross) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM periods
WHERE period_label IS NOT NULL
GROUP BY ALL
