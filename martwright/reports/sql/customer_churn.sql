SELECT
    CASE
        WHEN idle >= 180 THEN 'Churned (180+ days)' WHEN idle >= 90 THEN 'Dormant (91-180 days)'
        WHEN idle >= 30 THEN 'At Risk (31-90 days)' ELSE 'Active (0-30 days)'
    END AS customer_status,
    count(*) AS customer_count,
    (count(*) * 100000 // (sum(count(*)) OVER ())::BIGINT * 0.001)::DECIMAL(20, 2) AS pct_of_customers
FROM (
    SELECT DATE '2018-10-15' - max(bought) AS idle FROM live_items WHERE bought IS NOT NULL GROUP BY customer_key
)
GROUP BY customer_status
