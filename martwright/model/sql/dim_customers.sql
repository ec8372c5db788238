-- Accepted customers with the coordinates of their zip prefix.
SELECT accounts.*, geolocation_lat AS latitude, geolocation_lng AS longitude
FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM stg_customers WHERE customer_id != '') AS accounts
LEFT JOIN dim_geolocation ON geolocation_zip_code_prefix = customer_zip_code_prefix
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
