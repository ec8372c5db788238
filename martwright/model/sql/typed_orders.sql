-- Every staged order with blanks as null, and its five timestamps read into one list.
SELECT
    *,
    list_transform(
        texts,
        lambda text: CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d\d \d\d?:\d\d') THEN try_strptime(
            regexp_replace(regexp_replace(text, '-([789]\d) ', '-19\1 '), '-(\d\d) ', '-20\1 '),
            '%d-%m-%Y %H:%M'
        ) END
    ) AS moments
FROM (
    SELECT
        *,
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date] AS texts
    FROM (SELECT nullif(COLUMNS(*), '') FROM stg_orders)
)
