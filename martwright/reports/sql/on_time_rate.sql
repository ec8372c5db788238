SELECT
    if(arrived > promised, 'Late', 'On Time') AS delivery_performance,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    (count(*) * 100000 // (SELECT count(arrived) FROM sold_items) * 0.001)::DECIMAL(20, 2) AS pct_of_delivered
FROM sold_items
WHERE arrived - promised IS NOT NULL
GROUP BY delivery_performance
