SELECT
    table_name, key_columns,
    count(*) FILTER (n > 1) AS violations,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    (sum(n) - count(key))::BIGINT AS surplus_rows
FROM (
    SELECT table_name, key_columns, key, count(key) AS n, count(DISTINCT key || text) AS versions
    FROM keyed_rows
    GROUP BY ALL
)
GROUP BY ALL
