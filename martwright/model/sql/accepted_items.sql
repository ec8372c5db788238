-- Usable items whose key belongs to exactly one distinct row.
SELECT *
FROM (SELECT DISTINCT * FROM typed_items WHERE usable)
QUALIFY count(*) OVER (PARTITION BY order_id, number) = 1
