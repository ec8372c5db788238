-- One row per day between the bounds.
SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    date_part('year', full_date)::INT AS year,
    date_part('quarter', full_date)::TINYINT AS quarter,
    date_part('month', full_date)::TINYINT AS month,
    strftime(full_date, '%B') AS month_name,
    date_part('day', full_date)::TINYINT AS day_of_month,
    (isodow(full_date) % 7 + 1)::TINYINT AS day_of_week,
    strftime(full_date, '%A') AS day_name,
    (isodow(full_date) >= 6)::TINYINT AS is_weekend
FROM (
    SELECT unnest(generate_series(true_global_min::DATE, true_global_max::DATE, INTERVAL 1 DAY))::DATE AS full_date
    FROM lifecycle_bounds
)
