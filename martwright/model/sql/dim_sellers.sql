-- Accepted sellers with the coordinates of their zip prefix.
SELECT shops.*, geolocation_lat AS latitude, geolocation_lng AS longitude
FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM stg_sellers WHERE seller_id != '') AS shops
LEFT JOIN dim_geolocation ON geolocation_zip_code_prefix = seller_zip_code_prefix
QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
