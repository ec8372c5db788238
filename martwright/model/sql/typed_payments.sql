-- Every staged payment with blanks as null, and its numbers read beside their text.
SELECT
    *,
    if(regexp_full_match(payment_sequential, '\d{1,9}'), TRY_CAST(payment_sequential AS INT), NULL) AS number,
    if(
        regexp_full_match(payment_installments, '\d{1,9}'), TRY_CAST(payment_installments AS INT), NULL
    ) AS installments,
    if(
        regexp_full_match(payment_value, '-?\d+(\.\d+)?'), TRY_CAST(payment_value AS DECIMAL(10, 2)), NULL
    ) AS amount,
    order_id IS NOT NULL AND number IS NOT NULL AND amount IS NOT NULL AS usable
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_order_payments)
