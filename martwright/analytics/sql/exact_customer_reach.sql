-- Reach with true distinct counts in place of the estimates.
SELECT
    ['month_category', 'month', 'category', 'total'][grouping(purchase_month, category) + 1] AS grouping_level,
    purchase_month, category,
    count(*) AS items,
    count(DISTINCT customer_key) AS customers
FROM (
    SELECT purchase_date_key // 100 AS purchase_month, product_category_name_english AS category, customer_key
    FROM live_items
    JOIN dim_products ON product_id = product_key
    WHERE bought IS NOT NULL
)
GROUP BY CUBE (purchase_month, category)
HAVING items > 0
