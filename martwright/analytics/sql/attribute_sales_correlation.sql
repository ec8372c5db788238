WITH sales AS (
    SELECT dim_products.*, count(gross) AS units
    FROM dim_products
    LEFT JOIN live_items ON product_key = product_id
    GROUP BY ALL
)
SELECT
    product_category_name_english, attribute,
    count(size) AS products,
    nullif(round(corr(size, units), 9), 'NaN') AS correlation
FROM sales
UNPIVOT INCLUDE NULLS (size FOR attribute IN (COLUMNS('_(length|qty|g|cm)$')))
GROUP BY ALL
