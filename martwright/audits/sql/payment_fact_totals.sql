SELECT row_count AS total_fact_rows, total_payment_value
FROM reconcile_payment_fact
WHERE source_table = 'fact_order_payments'
