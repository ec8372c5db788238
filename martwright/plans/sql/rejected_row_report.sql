WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY table_name, text) AS occurrence,
        count(DISTINCT text) OVER (PARTITION BY table_name, key) AS versions
    FROM keyed_rows
),
judged AS (
    SELECT
        table_name,
        CASE
            WHEN key IS NULL THEN 'unusable'
            WHEN occurrence > 1 THEN 'copy'
            WHEN versions > 1 THEN 'conflict'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM accepted_orders) THEN 'no_order'
            ELSE 'loaded'
        END AS outcome,
        amount
    FROM numbered
    UNION ALL
    SELECT 'stg_geolocation', if(geolocation_zip_code_prefix IS NULL, 'unusable', 'loaded'), NULL
    FROM typed_positions
)
SELECT table_name, outcome, count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM judged
GROUP BY ALL
