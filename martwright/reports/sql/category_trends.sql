SELECT
    year(bought)::INT AS year,
    month(bought)::TINYINT AS month,
    monthname(bought) AS month_name,
    product_category_name_english,
    count(DISTINCT order_id) AS orders,
    count(*) AS units_sold,
    sum(gross)::DECIMAL(20, 2) AS revenue,
    ((sum(price) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_price
FROM live_items
JOIN dim_products ON product_id = product_key
WHERE bought IS NOT NULL
GROUP BY ALL
