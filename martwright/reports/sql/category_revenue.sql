SELECT
    product_category_name_english, product_category_name, total_orders, units AS total_items_sold,
    total_price, total_freight, total_revenue, avg_price AS avg_item_price, avg_order_value
FROM product_sales
