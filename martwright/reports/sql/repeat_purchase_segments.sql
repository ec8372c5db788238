SELECT
    CASE
        WHEN n > 10 THEN '11+ purchases' WHEN n > 5 THEN '6-10 purchases' WHEN n > 1 THEN '2-5 purchases'
        ELSE 'One-time'
    END AS customer_segment,
    count(*) AS customer_count,
    (
        count(*) * 100000 // (SELECT nullif(count(DISTINCT customer_key), 0) FROM sold_items) * 0.001
    )::DECIMAL(20, 2) AS pct_of_customers,
    ((sum(n) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_purchases_per_customer
FROM (SELECT count(DISTINCT order_id) AS n FROM live_items WHERE bought IS NOT NULL GROUP BY customer_key)
GROUP BY customer_segment
