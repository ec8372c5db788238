-- Sales per known seller.
SELECT
    seller_id, seller_city, seller_state,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    sum(price)::DECIMAL(20, 2) AS total_price,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(gross)::DECIMAL(20, 2) AS total_revenue,
    ((sum(price) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2) AS avg_item_price,
    ((sum(gross) * 1000)::BIGINT // total_orders * 0.001)::DECIMAL(20, 2) AS avg_order_value
FROM live_items
JOIN dim_sellers ON seller_id = seller_key
GROUP BY ALL
