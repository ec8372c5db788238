WITH records AS (
    SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS record FROM export_lines WHERE line_no != 1
),
split AS (
    SELECT
        *,
        regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+') AND len(fields) = CASE source_table
            WHEN 'stg_category_translation' THEN 2 WHEN 'stg_sellers' THEN 4 WHEN 'stg_customers' THEN 5
            WHEN 'stg_geolocation' THEN 5 WHEN 'stg_order_payments' THEN 5 WHEN 'stg_order_items' THEN 7
            WHEN 'stg_orders' THEN 8 WHEN 'stg_products' THEN 9 ELSE 0
        END AS well_formed,
        list_transform(
            if(well_formed, fields, []),
            lambda field: nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), '\N')
        ) AS texts
    FROM records
)
SELECT
    file_name, line_no, source_table, well_formed,
    texts[1] AS field_1, texts[2] AS field_2, texts[3] AS field_3, texts[4] AS field_4, texts[5] AS field_5,
    texts[6] AS field_6, texts[7] AS field_7, texts[8] AS field_8, texts[9] AS field_9
FROM split
