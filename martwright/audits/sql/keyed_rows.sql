-- Every row of the keyed exports with its key (null if the row is unusable), whole text and amount.
SELECT
    'stg_order_items' AS table_name, 'order_id,order_item_id' AS key_columns,
    if(usable, number || ':' || order_id, NULL) AS key, to_json(staged) AS text, order_id, amount
FROM typed_items AS staged
UNION ALL
SELECT
    'stg_order_payments', 'order_id,payment_sequential',
    if(usable, number || ':' || order_id, NULL), to_json(staged), order_id, amount
FROM typed_payments AS staged
UNION ALL
SELECT 'stg_orders', 'order_id', order_id, to_json(staged), NULL, NULL
FROM typed_orders AS staged
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, to_json(staged), NULL, NULL
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_customers) AS staged
UNION ALL
SELECT 'stg_sellers', 'seller_id', seller_id, to_json(staged), NULL, NULL
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_sellers) AS staged
UNION ALL
SELECT 'stg_products', 'product_id', product_id, to_json(staged), NULL, NULL
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_products) AS staged
UNION ALL
SELECT 'stg_category_translation', 'product_category_name', product_category_name, to_json(staged), NULL, NULL
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_category_translation) AS staged
