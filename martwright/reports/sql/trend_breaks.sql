WITH months AS (
    SELECT
        date_trunc('month', bought) AS start,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_key) AS unique_customers,
        (sum(gross) * 100)::BIGINT AS cents,
        nullif(lag(cents) OVER (ORDER BY start), 0) AS cents_before,
        lag(orders) OVER (ORDER BY start) AS orders_before
    FROM live_items
    WHERE bought IS NOT NULL
    GROUP BY start
)
SELECT
    year(start)::INT AS year,
    month(start)::TINYINT AS month,
    monthname(start) AS month_name,
    orders,
    unique_customers,
    (cents * 0.01)::DECIMAL(20, 2) AS revenue,
    (cents * 10 // orders * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    ((cents - cents_before) * 100000 // cents_before * 0.001)::DECIMAL(20, 2) AS revenue_pct_change,
    ((orders - orders_before) * 100000 // orders_before * 0.001)::DECIMAL(20, 2) AS order_volume_pct_change,
    CASE
        WHEN 5 * abs(cents - cents_before) > abs(cents_before) THEN 'Significant Shift'
        WHEN 5 * abs(orders - orders_before) > orders_before THEN 'Volume Shift'
        ELSE 'Normal'
    END AS trend_status
FROM months
WHERE orders_before IS NOT NULL
