-- Orders whose id belongs to exactly one distinct row, with their five date keys in a list.
SELECT *, list_transform(moments, lambda moment: strftime(moment, '%Y%m%d')::INT) AS date_keys
FROM (SELECT DISTINCT * FROM typed_orders WHERE order_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
