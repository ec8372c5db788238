SELECT *, (total_orders * 100000 // (sum(total_orders) OVER ())::BIGINT * 0.001)::DECIMAL(20, 2) AS pct_of_orders
FROM (
    SELECT
        order_status,
        count(DISTINCT order_id) AS total_orders,
        count(*) AS total_items,
        sum(gross)::DECIMAL(20, 2) AS total_revenue
    FROM sold_items
    GROUP BY ALL
)
