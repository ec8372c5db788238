-- Every staged item with blanks as null, and its numbers read beside their text.
SELECT
    *,
    if(regexp_full_match(order_item_id, '\d{1,9}'), TRY_CAST(order_item_id AS INT), NULL) AS number,
    if(regexp_full_match(price, '-?\d+(\.\d+)?'), TRY_CAST(price AS DECIMAL(10, 2)), NULL) AS amount,
    if(
        regexp_full_match(freight_value, '-?\d+(\.\d+)?'), TRY_CAST(freight_value AS DECIMAL(10, 2)), NULL
    ) AS freight,
    order_id IS NOT NULL AND number IS NOT NULL AND amount IS NOT NULL AND freight IS NOT NULL AS usable
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_order_items)
