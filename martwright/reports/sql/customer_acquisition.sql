SELECT
    year(bought)::INT AS year,
    month(bought)::TINYINT AS month,
    monthname(bought) AS month_name,
    count(DISTINCT customer_key) AS new_customer_acquisitions,
    count(DISTINCT order_id) AS orders_in_month
FROM sold_items
WHERE bought IS NOT NULL
GROUP BY ALL
