WITH purchases AS (
    SELECT
        customer_unique_id AS person, bought, gross,
        date_trunc('month', min(bought) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM live_items
    JOIN dim_customers ON customer_id = customer_key
    WHERE bought IS NOT NULL AND customer_unique_id IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, bought)::INT AS months_since,
    cohort_size,
    count(DISTINCT person) AS active_persons,
    (active_persons * 100000 // cohort_size * 0.001)::DECIMAL(20, 2) AS retention_pct,
    sum(gross)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, count(DISTINCT person) OVER (PARTITION BY cohort_month) AS cohort_size FROM purchases)
GROUP BY cohort_month, months_since, cohort_size
