-- Accepted products with typed attributes and an English category.
WITH accepted AS (
    SELECT * RENAME (
        product_name_lenght AS product_name_length, product_description_lenght AS product_description_length
    )
    FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM stg_products WHERE product_id != '')
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
)
SELECT
    product_id,
    product_category_name,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category_name_english,
    TRY_CAST(regexp_extract(COLUMNS('_(length|qty|g|cm)$'), '^\d{1,9}$') AS INT)
FROM accepted
LEFT JOIN accepted_translations USING (product_category_name)
