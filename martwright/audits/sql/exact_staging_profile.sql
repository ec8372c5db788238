-- The profile with true distinct counts in place of the estimates.
SELECT
    table_name, column_name,
    count(*) AS total_rows,
    count(*) FILTER (text IS NULL) AS null_values,
    count(*) FILTER (text = '') AS blank_values,
    min(length(nullif(text, '')))::INT AS min_length,
    max(length(nullif(text, '')))::INT AS max_length,
    count(DISTINCT nullif(text, '')) AS distinct_values
FROM staged_values
GROUP BY ALL
