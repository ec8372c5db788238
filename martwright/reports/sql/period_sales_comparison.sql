WITH described AS (
    SELECT
        order_id, gross, product_category_name_english, seller_key, customer_state,
        bought >= DATE '2018-07-16' AS is_current
    FROM live_items
    LEFT JOIN dim_products ON product_id = product_key
    LEFT JOIN dim_customers ON customer_id = customer_key
    WHERE bought BETWEEN DATE '2018-04-16' AND DATE '2018-10-14'
)
SELECT
    segment_type,
    segment_id,
    count(DISTINCT order_id) FILTER (is_current) AS orders,
    count(*) FILTER (is_current) AS items,
    coalesce(sum(gross) FILTER (is_current), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) FILTER (NOT is_current) AS prior_orders,
    count(*) FILTER (NOT is_current) AS prior_items,
    coalesce(sum(gross) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS prior_revenue,
    (
        ((revenue - prior_revenue) * 100)::BIGINT * 100000 // nullif((prior_revenue * 100)::BIGINT, 0) * 0.001
    )::DECIMAL(20, 2) AS revenue_pct_change
FROM (
    SELECT 'total' AS segment_type, NULL::VARCHAR AS segment_id, * FROM described
    UNION ALL SELECT 'category', product_category_name_english, * FROM described
    UNION ALL SELECT 'seller', seller_key, * FROM described
    UNION ALL SELECT 'customer_state', customer_state, * FROM described
)
GROUP BY segment_type, segment_id
