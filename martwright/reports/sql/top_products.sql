SELECT
    product_id AS product_key, product_category_name_english, total_orders, units AS units_sold,
    total_price, total_freight, total_revenue, avg_price,
    (row_number() OVER (ORDER BY total_revenue DESC, product_id))::INT AS revenue_rank
FROM product_sales
QUALIFY revenue_rank <= 50
