WITH segmented (segment_type, segment_id, segment_detail, order_id, gross) AS (
    SELECT 'by_customer', customer_id, customer_city, order_id, gross
    FROM live_items JOIN dim_customers ON customer_id = customer_key
    UNION ALL
    SELECT 'by_category', product_category_name_english, product_category_name, order_id, gross
    FROM live_items JOIN dim_products ON product_id = product_key
    UNION ALL
    SELECT 'by_seller', seller_id, seller_city, order_id, gross
    FROM live_items JOIN dim_sellers ON seller_id = seller_key
)
SELECT
    segment_type, segment_id, segment_detail,
    count(DISTINCT order_id) AS order_count,
    ((sum(gross) * 1000)::BIGINT // order_count * 0.001)::DECIMAL(20, 2) AS avg_order_value,
    sum(gross)::DECIMAL(20, 2) AS total_spend
FROM segmented
GROUP BY ALL
