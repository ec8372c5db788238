WITH days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS full_date FROM live_items
)
SELECT
    full_date,
    count(DISTINCT order_id) AS open_orders,
    count(DISTINCT order_id) FILTER (picked_up IS NULL OR picked_up > full_date) AS awaiting_carrier,
    count(DISTINCT order_id) FILTER (picked_up <= full_date) AS in_transit,
    count(DISTINCT order_id) FILTER (promised < full_date) AS overdue,
    coalesce(sum(gross), 0)::DECIMAL(20, 2) AS open_value
FROM days
LEFT JOIN live_items ON bought <= full_date AND full_date < coalesce(arrived, DATE '9999-12-31')
GROUP BY ALL
