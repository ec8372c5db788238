WITH limits (pattern, max_length) AS (
    VALUES
        ('(order|customer|customer_unique|product|seller)_id', 50), ('.*_city|product_category_name.*', 100),
        ('.*_zip_code_prefix', 10), ('.*_state', 5), ('order_status', 20), ('payment_type', 30)
),
counts (table_name, column_name, rule, violations) AS (
    SELECT table_name, column_name, 'too_long', count(*) FILTER (length(text) > max_length)
    FROM staged_values JOIN limits ON regexp_full_match(column_name, pattern)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'missing', count(*) - count(nullif(text, ''))
    FROM staged_values
    WHERE column_name IN ('order_id', 'order_item_id', 'payment_sequential', 'price', 'freight_value')
        OR column_name IN ('payment_value', 'geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng')
        OR table_name || '.' || column_name IN (
            'stg_customers.customer_id', 'stg_sellers.seller_id', 'stg_products.product_id',
            'stg_category_translation.product_category_name'
        )
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unreadable', count(*) FILTER (NOT regexp_full_match(text, '\d{0,9}'))
    FROM staged_values
    WHERE regexp_matches(column_name, '_(item_id|sequential|installments|lenght|qty|g|cm)$')
    GROUP BY ALL
    UNION ALL
    SELECT
        'stg_order_items', unnest(['price', 'freight_value']), 'unreadable',
        unnest([count(price) - count(amount), count(freight_value) - count(freight)])
    FROM typed_items
    UNION ALL
    SELECT 'stg_order_payments', 'payment_value', 'unreadable', count(payment_value) - count(amount)
    FROM typed_payments
    UNION ALL
    SELECT
        'stg_geolocation', unnest(['geolocation_lat', 'geolocation_lng']), 'unreadable',
        unnest([count(geolocation_lat) - count(lat), count(geolocation_lng) - count(lng)])
    FROM typed_positions
    UNION ALL
    SELECT
        'stg_orders',
        unnest([
            'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
            'order_delivered_customer_date', 'order_estimated_delivery_date'
        ]),
        'unreadable',
        unnest([*COLUMNS(*)])
    FROM unmapped_lifecycle_dates
)
SELECT * FROM counts WHERE violations > 0
