-- One row per zip prefix. Division gives a double here, so means are cut to nine places and then rounded.
SELECT
    geolocation_zip_code_prefix,
    round((sum(lat) * 1000000000)::BIGINT // count(lat) * 0.000000001, 8)::DECIMAL(10, 8) AS geolocation_lat,
    round((sum(lng) * 1000000000)::BIGINT // count(lng) * 0.000000001, 8)::DECIMAL(11, 8) AS geolocation_lng,
    any_value(
        geolocation_city ORDER BY strip_accents(lower(geolocation_city)) DESC, geolocation_city DESC
    ) AS geolocation_city,
    any_value(
        geolocation_state ORDER BY strip_accents(lower(geolocation_state)) DESC, geolocation_state DESC
    ) AS geolocation_state
FROM typed_positions
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
