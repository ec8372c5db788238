-- Accepted payments of accepted orders.
SELECT
    order_id,
    number AS payment_sequential,
    customer_id AS customer_key,
    date_keys[1] AS purchase_date_key,
    payment_type,
    installments AS payment_installments,
    amount AS payment_value
FROM accepted_payments
JOIN accepted_orders USING (order_id)
