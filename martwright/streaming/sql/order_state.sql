WITH latest AS (
    SELECT
        *,
        list_transform(
            [order_estimated_delivery_date, order_delivered_customer_date],
            lambda text: CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d\d \d\d?:\d\d') THEN try_strptime(
                regexp_replace(regexp_replace(text, '-([789]\d) ', '-19\1 '), '-(\d\d) ', '-20\1 '),
                '%d-%m-%Y %H:%M'
            )::DATE END
        ) AS days
    FROM latest_order_updates
)
SELECT
    order_id, update_id, changed_at,
    nullif(order_status, '') AS order_status,
    days[1] AS estimated_date,
    days[2] AS delivered_date,
    (days[2] - days[1])::INT AS days_late
FROM latest
