SELECT
    date_trunc('hour', changed_at) AS hour_start,
    nullif(order_status, '') AS order_status,
    count(DISTINCT update_id) AS update_count
FROM order_updates
GROUP BY ALL
