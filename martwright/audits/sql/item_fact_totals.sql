SELECT row_count AS total_fact_rows, total_price AS total_revenue, total_freight
FROM reconcile_item_fact
WHERE source_table = 'fact_order_items'
