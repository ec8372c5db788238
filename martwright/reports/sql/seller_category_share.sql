WITH categorised AS (
    SELECT *, sum(gross) OVER (PARTITION BY product_category_name_english) AS market
    FROM live_items
    JOIN dim_products ON product_id = product_key
)
SELECT
    seller_id, seller_city, seller_state, product_category_name_english,
    count(DISTINCT order_id) AS orders,
    count(*) AS units_sold,
    sum(gross)::DECIMAL(20, 2) AS revenue,
    ((sum(price) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_price,
    (
        (sum(gross) * 10000000)::BIGINT // nullif(max(market) * 100, 0)::BIGINT * 0.001
    )::DECIMAL(20, 2) AS pct_category_market_share
FROM categorised
JOIN dim_sellers ON seller_id = seller_key
GROUP BY ALL
ORDER BY revenue DESC, seller_id, product_category_name_english
LIMIT 100
