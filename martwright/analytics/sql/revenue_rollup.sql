SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS period_type,
    year, quarter, month,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_key) AS unique_customers,
    count(*) AS total_items,
    sum(price)::DECIMAL(20, 2) AS total_price,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(gross)::DECIMAL(20, 2) AS total_revenue
FROM live_items
JOIN dim_date ON full_date = bought
GROUP BY ROLLUP (year, quarter, month)
HAVING total_items > 0
