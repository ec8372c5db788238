SELECT
    payment_type,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_payment_records,
    sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
    ((sum(payment_value) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_payment_value,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS successful_deliveries,
    count(DISTINCT order_id) FILTER (order_status = 'cancelled') AS cancelled_orders,
    (successful_deliveries * 100000 // total_orders * 0.001)::DECIMAL(20, 2) AS success_rate_pct,
    (cancelled_orders * 100000 // total_orders * 0.001)::DECIMAL(20, 2) AS cancellation_rate_pct
FROM fact_order_payments
LEFT JOIN sold_items USING (order_id)
GROUP BY ALL
