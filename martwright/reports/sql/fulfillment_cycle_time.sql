SELECT
    order_id,
    (approved - bought)::INT AS days_to_approve,
    (picked_up - approved)::INT AS days_to_carrier_pickup,
    (arrived - picked_up)::INT AS days_carrier_transit,
    days_to_approve + days_to_carrier_pickup + days_carrier_transit AS total_fulfillment_days
FROM sold_items
WHERE total_fulfillment_days IS NOT NULL
ORDER BY total_fulfillment_days DESC, order_id, order_item_id
LIMIT 100
