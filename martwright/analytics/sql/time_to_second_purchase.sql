WITH waits AS (
    SELECT visits[2] - visits[1] AS gap, coalesce(visits[2], DATE '2018-10-15') - visits[1] AS watched
    FROM (
        SELECT list(DISTINCT bought ORDER BY bought) AS visits
        FROM live_items
        WHERE customer_key IS NOT NULL AND bought <= DATE '2018-10-15'
        GROUP BY customer_key
    )
),
steps AS (
    SELECT days::INT AS days, count(*) AS waiting, count(*) FILTER (gap = days) AS returned
    FROM (SELECT DISTINCT gap AS days FROM waits)
    JOIN waits ON watched >= days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM steps
