SELECT
    product_id, product_category_name_english, product_weight_g, COLUMNS('_cm$'), product_photos_qty,
    units AS units_sold, avg_price, total_revenue
FROM product_sales
WHERE units > 5
ORDER BY units DESC, product_id
LIMIT 50
