-- Every staged position with blanks as null, and its coordinates read beside their text.
SELECT
    *,
    if(
        regexp_full_match(geolocation_lat, '-?\d+(\.\d+)?'), TRY_CAST(geolocation_lat AS DECIMAL(10, 8)), NULL
    ) AS lat,
    if(
        regexp_full_match(geolocation_lng, '-?\d+(\.\d+)?'), TRY_CAST(geolocation_lng AS DECIMAL(11, 8)), NULL
    ) AS lng
FROM (SELECT nullif(COLUMNS(*), '') FROM stg_geolocation)
