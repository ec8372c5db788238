SELECT
    year(bought)::INT AS year,
    month(bought)::TINYINT AS month,
    monthname(bought) AS month_name,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    sum(price)::DECIMAL(20, 2) AS total_price,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(gross)::DECIMAL(20, 2) AS total_revenue
FROM live_items
WHERE bought IS NOT NULL
GROUP BY ALL
