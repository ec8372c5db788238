-- Categories that are translated in exactly one way.
SELECT *
FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM stg_category_translation WHERE product_category_name != '')
QUALIFY count(*) OVER (PARTITION BY product_category_name) = 1
