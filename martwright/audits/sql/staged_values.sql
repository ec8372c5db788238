-- Every staged value as one row.
WITH staged_rows (table_name, entries) AS (
    SELECT 'stg_orders', to_json(stg_orders) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', to_json(stg_order_items) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', to_json(stg_order_payments) FROM stg_order_payments
    UNION ALL SELECT 'stg_customers', to_json(stg_customers) FROM stg_customers
    UNION ALL SELECT 'stg_sellers', to_json(stg_sellers) FROM stg_sellers
    UNION ALL SELECT 'stg_products', to_json(stg_products) FROM stg_products
    UNION ALL SELECT 'stg_category_translation', to_json(stg_category_translation) FROM stg_category_translation
    UNION ALL SELECT 'stg_geolocation', to_json(stg_geolocation) FROM stg_geolocation
)
SELECT table_name, column_name, entries ->> column_name AS text
FROM (SELECT *, unnest(json_keys(entries)) AS column_name FROM staged_rows)
