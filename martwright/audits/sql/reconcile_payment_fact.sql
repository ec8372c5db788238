SELECT source_table, row_count, paid::DECIMAL(20, 2) AS total_payment_value
FROM (
    SELECT 'stg_order_payments', count(*), sum(amount) FROM typed_payments
    UNION ALL
    SELECT 'fact_order_payments', count(*), sum(payment_value) FROM fact_order_payments
) AS totals (source_table, row_count, paid)
