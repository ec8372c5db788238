WITH ranked AS (
    SELECT
        product_id,
        count(gross) AS units,
        coalesce(sum(gross), 0)::DECIMAL(20, 2) AS revenue,
        row_number() OVER best_first AS revenue_rank,
        (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
        sum(revenue) OVER () AS everything
    FROM dim_products
    LEFT JOIN live_items ON product_key = product_id
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, revenue, revenue_rank, cumulative_revenue,
    CASE
        WHEN units = 0 THEN 'unsold'
        WHEN cumulative_revenue - revenue < 0.80 * everything THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * everything THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
