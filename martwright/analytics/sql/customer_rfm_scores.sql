SELECT
    customer_key,
    (DATE '2018-10-15' - max(bought))::INT AS recency_days,
    count(DISTINCT order_id) AS frequency,
    sum(gross)::DECIMAL(20, 2) AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM live_items
WHERE customer_key IS NOT NULL AND bought IS NOT NULL
GROUP BY customer_key
