SELECT *
FROM (
    SELECT
        order_id, order_status,
        unnest([
            if(moments[2] < moments[1], 'approved_before_purchase', NULL),
            if(moments[3] < coalesce(moments[2], moments[1]), 'picked_up_before_approval', NULL),
            if(moments[4] < coalesce(moments[3], moments[2], moments[1]), 'delivered_before_pickup', NULL),
            if(date_keys[5] < date_keys[1], 'promised_before_purchase', NULL),
            if(order_status = 'delivered' AND moments[4] IS NULL, 'delivered_without_date', NULL),
            if(order_status = 'cancelled' AND moments[4] IS NOT NULL, 'cancelled_yet_delivered', NULL)
        ]) AS inconsistency
    FROM accepted_orders
)
WHERE inconsistency IS NOT NULL
