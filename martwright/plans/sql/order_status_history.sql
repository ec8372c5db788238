WITH marked AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) IS DISTINCT FROM status AS opens
    FROM (
        SELECT DISTINCT update_id, changed_at, order_id, coalesce(order_status, '') AS status
        FROM order_updates
        WHERE order_id != ''
    )
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY order_id ORDER BY changed_at, update_id))::INT AS version
    FROM marked
)
SELECT
    order_id, version,
    nullif(status, '') AS order_status,
    min(changed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS update_count
FROM numbered
GROUP BY order_id, version, status
