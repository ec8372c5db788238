WITH limits AS (
    SELECT
        order_id,
        number AS order_item_id,
        try_strptime(
            regexp_replace(regexp_replace(shipping_limit_date, '-([789]\d) ', '-19\1 '), '-(\d\d) ', '-20\1 '),
            '%d-%m-%Y %H:%M'
        )::DATE AS due
    FROM accepted_items
    WHERE regexp_full_match(shipping_limit_date, '\d\d?-\d\d?-\d\d \d\d?:\d\d')
)
SELECT
    seller_key,
    count(*) AS dispatched_items,
    count(*) FILTER (picked_up > due) AS late_dispatches,
    (late_dispatches * 100000 // count(*) * 0.001)::DECIMAL(20, 2) AS late_dispatch_pct,
    (
        (sum(picked_up - due) FILTER (picked_up > due) * 1000)::BIGINT // late_dispatches * 0.001
    )::DECIMAL(20, 2) AS avg_days_over,
    count(*) FILTER (arrived > promised) AS late_deliveries,
    count(*) FILTER (arrived > promised AND picked_up > due) AS late_after_late_dispatch
FROM live_items
JOIN limits USING (order_id, order_item_id)
WHERE seller_key IS NOT NULL AND picked_up - due IS NOT NULL
GROUP BY ALL
