WITH routes AS (
    SELECT
        seller_state, customer_state, freight_value, bought, arrived, promised,
        sin(radians(shop.latitude - home.latitude) / 2) ^ 2
            + cos(radians(shop.latitude)) * cos(radians(home.latitude))
            * sin(radians(shop.longitude - home.longitude) / 2) ^ 2 AS haversine
    FROM live_items
    JOIN dim_sellers AS shop ON seller_id = seller_key
    JOIN dim_customers AS home ON customer_id = customer_key
)
SELECT
    seller_state, customer_state,
    count(*) AS items,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    avg(2 * 6371 * asin(sqrt(if(haversine > 1, 1, abs(haversine))))) AS avg_distance_km,
    median(arrived - bought)::DOUBLE AS median_delivery_days,
    (
        count(*) FILTER (arrived > promised) * 100000 // nullif(count(arrived - promised), 0) * 0.001
    )::DECIMAL(20, 2) AS late_pct
FROM routes
GROUP BY ALL
