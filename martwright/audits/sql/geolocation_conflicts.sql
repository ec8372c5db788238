SELECT
    geolocation_zip_code_prefix,
    count(*) AS staged_rows,
    count(DISTINCT geolocation_city) AS city_spellings,
    count(DISTINCT geolocation_state) AS state_spellings,
    (max(lat) - min(lat))::DECIMAL(12, 8) AS lat_spread,
    (max(lng) - min(lng))::DECIMAL(12, 8) AS lng_spread,
    count(*) - count(lat + lng) AS rows_without_position
FROM typed_positions
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
