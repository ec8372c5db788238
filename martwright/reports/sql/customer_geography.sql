SELECT
    customer_state, customer_city,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT order_id) AS total_orders,
    sum(gross)::DECIMAL(20, 2) AS total_revenue,
    round(latitude, 4)::DECIMAL(11, 4) AS latitude,
    round(longitude, 4)::DECIMAL(11, 4) AS longitude
FROM live_items
JOIN dim_customers ON customer_id = customer_key
GROUP BY customer_state, customer_city, dim_customers.latitude, dim_customers.longitude
