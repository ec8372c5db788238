-- The item fact with real dates and each item's gross amount.
SELECT
    *,
    price + freight_value AS gross,
    strptime(purchase_date_key::VARCHAR, '%Y%m%d')::DATE AS bought,
    strptime(approved_date_key::VARCHAR, '%Y%m%d')::DATE AS approved,
    strptime(carrier_delivered_date_key::VARCHAR, '%Y%m%d')::DATE AS picked_up,
    strptime(customer_delivered_date_key::VARCHAR, '%Y%m%d')::DATE AS arrived,
    strptime(estimated_delivery_date_key::VARCHAR, '%Y%m%d')::DATE AS promised
FROM fact_order_items
