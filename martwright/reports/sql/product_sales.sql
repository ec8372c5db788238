-- Sales per known product. Division gives a double here, so quotients are cut to three places in
-- integer arithmetic and then rounded by the cast; the other statements do the same.
SELECT
    dim_products.*,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS units,
    sum(price)::DECIMAL(20, 2) AS total_price,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(gross)::DECIMAL(20, 2) AS total_revenue,
    ((sum(price) * 1000)::BIGINT // units * 0.001)::DECIMAL(20, 2) AS avg_price,
    ((sum(gross) * 1000)::BIGINT // total_orders * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM live_items
JOIN dim_products ON product_id = product_key
GROUP BY ALL
