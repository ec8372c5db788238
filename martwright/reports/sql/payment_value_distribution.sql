SELECT
    CASE
        WHEN paid >= 500 THEN 'Over $500' WHEN paid >= 250 THEN '$250-$500' WHEN paid >= 100 THEN '$100-$250'
        WHEN paid >= 50 THEN '$50-$100' ELSE 'Under $50'
    END AS payment_range,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS unique_orders,
    sum(paid)::DECIMAL(20, 2) AS total_value,
    ((sum(paid) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_payment_value,
    (
        (sum(paid) * 10000000)::BIGINT // nullif(sum(sum(paid)) OVER () * 100, 0)::BIGINT * 0.001
    )::DECIMAL(20, 2) AS pct_of_total_revenue
FROM (SELECT order_id, payment_value AS paid FROM fact_order_payments)
GROUP BY payment_range
