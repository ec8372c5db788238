SELECT
    payment_installments,
    count(*) AS payment_records,
    count(DISTINCT order_id) AS orders,
    sum(paid)::DECIMAL(20, 2) AS total_value,
    ((sum(paid) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_installment_value,
    payment_installments::DECIMAL(20, 2) AS avg_installments_per_order,
    (
        (sum(paid) * 10000000)::BIGINT // nullif(sum(sum(paid)) OVER () * 100, 0)::BIGINT * 0.001
    )::DECIMAL(20, 2) AS pct_of_installment_revenue
FROM (SELECT *, payment_value AS paid FROM fact_order_payments WHERE payment_installments IS NOT NULL)
GROUP BY payment_installments
QUALIFY payment_installments > 0
