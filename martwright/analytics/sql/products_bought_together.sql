WITH members AS (
    SELECT order_id, product_key, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_id, product_key FROM live_items WHERE product_key IS NOT NULL)
)
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING orders_both >= 2
