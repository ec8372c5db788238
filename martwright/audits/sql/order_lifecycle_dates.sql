SELECT
    order_id,
    moments[1] AS purchased_at,
    moments[2] AS approved_at,
    moments[3] AS carrier_at,
    moments[4] AS delivered_at,
    moments[5] AS estimated_at,
    date_keys[1] AS purchase_date_key,
    date_keys[2] AS approved_date_key,
    date_keys[3] AS carrier_delivered_date_key,
    date_keys[4] AS customer_delivered_date_key,
    date_keys[5] AS estimated_delivery_date_key,
    (list_count(texts) - list_count(moments))::INT AS unreadable_values
FROM accepted_orders
