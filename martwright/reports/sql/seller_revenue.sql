SELECT * FROM seller_sales ORDER BY total_revenue DESC, seller_id LIMIT 50
