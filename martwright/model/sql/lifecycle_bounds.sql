-- The earliest and latest readable timestamp of all staged orders.
SELECT min(moment) AS true_global_min, max(moment) AS true_global_max
FROM (SELECT unnest(moments) AS moment FROM typed_orders)
