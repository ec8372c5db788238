SELECT count(*) AS orphaned_payment_rows FROM typed_payments ANTI JOIN typed_orders USING (order_id)
