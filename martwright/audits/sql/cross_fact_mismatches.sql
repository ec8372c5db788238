SELECT order_id, items_total, payments_total, (items_total - payments_total)::DECIMAL(20, 2) AS difference
FROM order_summary_mart
WHERE abs(difference) > 0.01
