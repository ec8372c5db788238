SELECT
    order_id, order_item_id,
    promised AS estimated_delivery_date,
    arrived AS actual_delivery_date,
    (arrived - promised)::INT AS days_difference,
    CASE
        WHEN days_difference > 7 THEN 'Late (8+ days)' WHEN days_difference > 0 THEN 'Late (1-7 days)'
        WHEN days_difference = 0 THEN 'On Time' ELSE 'Early'
    END AS delivery_status,
    order_status
FROM sold_items
WHERE days_difference IS NOT NULL
ORDER BY days_difference DESC, order_id, order_item_id
LIMIT 100
