SELECT
    CASE WHEN n > 3 THEN '4+ Payments' WHEN n > 1 THEN '2-3 Payments' ELSE 'Single Payment' END AS payment_pattern,
    count(*) AS order_count,
    ((sum(paid) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    sum(paid)::DECIMAL(20, 2) AS total_revenue,
    (count(*) * 100000 // (sum(count(*)) OVER ())::BIGINT * 0.001)::DECIMAL(20, 2) AS pct_of_orders
FROM (SELECT count(*) AS n, sum(payment_value) AS paid FROM fact_order_payments GROUP BY order_id)
GROUP BY payment_pattern
