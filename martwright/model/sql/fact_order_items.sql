-- Accepted items of accepted orders.
SELECT
    order_id,
    number AS order_item_id,
    NULL::VARCHAR AS customer_zip_code_prefix,
    customer_id AS customer_key,
    product_id AS product_key,
    seller_id AS seller_key,
    date_keys[1] AS purchase_date_key,
    date_keys[2] AS approved_date_key,
    date_keys[3] AS carrier_delivered_date_key,
    date_keys[4] AS customer_delivered_date_key,
    date_keys[5] AS estimated_delivery_date_key,
    order_status,
    amount AS price,
    freight AS freight_value
FROM accepted_items
JOIN accepted_orders USING (order_id)
