SELECT
    seller_state, seller_city,
    count(DISTINCT seller_id) AS seller_count,
    count(DISTINCT customer_key) AS unique_customers_reached,
    count(DISTINCT order_id) AS total_orders,
    sum(gross)::DECIMAL(20, 2) AS total_revenue,
    ((sum(latitude) * 100000000)::BIGINT // count(latitude) * 0.00000001)::DECIMAL(11, 4) AS avg_latitude,
    ((sum(longitude) * 100000000)::BIGINT // count(longitude) * 0.00000001)::DECIMAL(11, 4) AS avg_longitude
FROM live_items
JOIN dim_sellers ON seller_id = seller_key
GROUP BY ALL
