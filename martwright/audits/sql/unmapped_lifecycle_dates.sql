-- The calendar spans every readable timestamp, so only unreadable ones lack a day.
SELECT
    count(texts[1]) - count(moments[1]) AS unmapped_purchases,
    count(texts[2]) - count(moments[2]) AS unmapped_approvals,
    count(texts[3]) - count(moments[3]) AS unmapped_carrier_deliveries,
    count(texts[4]) - count(moments[4]) AS unmapped_customer_deliveries,
    count(texts[5]) - count(moments[5]) AS unmapped_estimates
FROM typed_orders
