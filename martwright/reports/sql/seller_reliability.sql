SELECT
    seller_id, seller_city, seller_state,
    count(DISTINCT order_id) AS total_orders,
    count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    (cancelled_orders * 100000 // total_orders * 0.001)::DECIMAL(20, 2) AS cancellation_rate,
    (
        count(*) FILTER (arrived <= promised) * 100000 // nullif(count(arrived), 0) * 0.001
    )::DECIMAL(20, 2) AS on_time_delivery_rate
FROM sold_items
JOIN dim_sellers ON seller_id = seller_key
GROUP BY ALL
HAVING total_orders > 10
