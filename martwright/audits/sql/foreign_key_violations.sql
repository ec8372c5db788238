-- A row of nulls, which pass, keeps the links of an empty fact in the result.
WITH links AS (
    SELECT 'fact_order_items' AS table_name, *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_order_items UNION ALL BY NAME SELECT NULL AS customer_key)
    UNPIVOT INCLUDE NULLS (key FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_order_payments', *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_order_payments UNION ALL BY NAME SELECT NULL AS customer_key)
    UNPIVOT INCLUDE NULLS (key FOR column_name IN (COLUMNS(*)))
),
known (suffix, id) AS (
    SELECT 'date_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'customer_key', customer_id FROM dim_customers
    UNION ALL SELECT 'product_key', product_id FROM dim_products
    UNION ALL SELECT 'seller_key', seller_id FROM dim_sellers
)
SELECT table_name, column_name, column_name LIKE '%date_key' AS declared, count(key) - count(id) AS violations
FROM links
LEFT JOIN known ON id = key AND suffix = regexp_extract(column_name, '[a-z]+_key$')
GROUP BY ALL
