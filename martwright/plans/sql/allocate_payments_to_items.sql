SELECT
    order_id, payment_sequential, order_item_id, product_key, seller_key, payment_type,
    (
        sign(payment_value) * 0.01 * (
            cut + (row_number() OVER (payment ORDER BY lost DESC, order_item_id) <= paid - sum(cut) OVER payment)::INT
        )::BIGINT
    )::DECIMAL(10, 2) AS allocated_value
FROM (
    SELECT *, paid * weight // sum(weight) OVER payment AS cut, paid * weight % sum(weight) OVER payment AS lost
    FROM (
        SELECT
            *,
            (abs(payment_value) * 100)::HUGEINT AS paid,
            CASE
                WHEN max(price + freight_value) OVER payment > 0 THEN (greatest(price + freight_value, 0) * 100)::BIGINT
                ELSE 1
            END AS weight
        FROM fact_order_payments
        LEFT JOIN fact_order_items USING (order_id)
        WINDOW payment AS (PARTITION BY order_id, payment_sequential)
    )
    WINDOW payment AS (PARTITION BY order_id, payment_sequential)
)
WINDOW payment AS (PARTITION BY order_id, payment_sequential)
