SELECT *
FROM lifecycle_bounds
POSITIONAL JOIN (
    SELECT count(*) AS total_records, min(full_date) AS min_date, max(full_date) AS max_date FROM dim_date
)
