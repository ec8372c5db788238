SELECT source_table, row_count, COLUMNS('^total_')::DECIMAL(20, 2)
FROM (
    SELECT 'stg_order_items', count(*), sum(amount), sum(freight) FROM typed_items
    UNION ALL
    SELECT 'fact_order_items', count(*), sum(price), sum(freight_value) FROM fact_order_items
) AS totals (source_table, row_count, total_price, total_freight)
