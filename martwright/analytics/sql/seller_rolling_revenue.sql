SELECT
    seller_key, purchase_date,
    (sum(gross) FILTER (bought = purchase_date))::DECIMAL(20, 2) AS day_revenue,
    (sum(gross) FILTER (purchase_date - bought < 30))::DECIMAL(20, 2) AS revenue_30d,
    count(DISTINCT order_id) FILTER (purchase_date - bought < 30) AS orders_30d,
    sum(gross)::DECIMAL(20, 2) AS revenue_to_date
FROM (SELECT DISTINCT seller_key, bought AS purchase_date FROM live_items)
JOIN live_items USING (seller_key)
WHERE bought <= purchase_date
GROUP BY ALL
