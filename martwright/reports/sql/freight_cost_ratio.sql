SELECT
    seller_id, seller_city, seller_state, product_category_name_english,
    count(*) AS items_sold,
    ((sum(price) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_item_price,
    ((sum(freight_value) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_freight_cost,
    (
        (sum(freight_value) * 10000000)::BIGINT // nullif(sum(price) * 100, 0)::BIGINT * 0.001
    )::DECIMAL(20, 2) AS freight_as_pct_of_price,
    sum(price)::DECIMAL(20, 2) AS total_price,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight
FROM live_items
JOIN dim_products ON product_id = product_key
JOIN dim_sellers ON seller_id = seller_key
GROUP BY ALL
ORDER BY freight_as_pct_of_price DESC NULLS LAST, seller_id, product_category_name_english
LIMIT 50
