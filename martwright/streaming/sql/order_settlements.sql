SELECT
    *,
    CASE
        WHEN items_total IS NULL THEN 'no_items'
        WHEN payments_total IS NULL THEN 'no_payment'
        WHEN items_total - payments_total > 0.01 THEN 'underpaid'
        WHEN payments_total - items_total > 0.01 THEN 'overpaid'
        ELSE 'matched'
    END AS settlement
FROM (SELECT order_id, sum(amount + freight)::DECIMAL(20, 2) AS items_total FROM accepted_items GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(amount)::DECIMAL(20, 2) AS payments_total FROM accepted_payments GROUP BY ALL)
    USING (order_id)
