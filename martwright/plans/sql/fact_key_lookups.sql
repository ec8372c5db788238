SELECT
    request_id, table_name, order_id, line_number, customer_key, product_key, seller_key,
    purchase_date_key, approved_date_key, carrier_delivered_date_key, customer_delivered_date_key,
    estimated_delivery_date_key, order_status, price, freight_value, payment_type, payment_installments, payment_value
FROM (SELECT DISTINCT * FROM lookup_requests)
JOIN (
    SELECT 'fact_order_items' AS table_name, order_item_id AS line_number, * FROM fact_order_items
    UNION ALL BY NAME
    SELECT 'fact_order_payments' AS table_name, payment_sequential AS line_number, * FROM fact_order_payments
) ON (customer_keys IS NULL OR list_contains(customer_keys, customer_key))
    AND (product_keys IS NULL OR list_contains(product_keys, product_key))
    AND (seller_keys IS NULL OR list_contains(seller_keys, seller_key))
    AND (first_date IS NULL OR strptime(purchase_date_key::VARCHAR, '%Y%m%d')::DATE >= first_date)
    AND (last_date IS NULL OR strptime(purchase_date_key::VARCHAR, '%Y%m%d')::DATE <= last_date)
WHERE coalesce(customer_keys, product_keys, seller_keys) IS NOT NULL OR coalesce(first_date, last_date) IS NOT NULL
