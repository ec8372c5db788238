SELECT DISTINCT table_name, count(*) AS total_rows FROM staged_values GROUP BY table_name, column_name
