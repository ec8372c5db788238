SELECT
    product_category_name,
    product_category_name_english AS shown_as,
    count(DISTINCT product_id) AS products,
    count(gross) AS units_sold,
    coalesce(sum(gross), 0)::DECIMAL(20, 2) AS revenue
FROM dim_products
ANTI JOIN (
    SELECT product_category_name FROM accepted_translations WHERE product_category_name_english IS NOT NULL
) USING (product_category_name)
LEFT JOIN live_items ON product_key = product_id
GROUP BY ALL
