SELECT
    payment_type,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_payments,
    sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
    ((sum(payment_value) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_payment_value,
    (
        (sum(payment_installments) * 1000)::BIGINT // count(payment_installments) * 0.001
    )::DECIMAL(20, 2) AS avg_installments,
    (count(*) * 100000 // (sum(count(*)) OVER ())::BIGINT * 0.001)::DECIMAL(20, 2) AS pct_of_total
FROM fact_order_payments
GROUP BY payment_type
