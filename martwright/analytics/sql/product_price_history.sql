WITH days AS (
    SELECT
        product_key, seller_key, bought,
        min(price) AS lowest,
        count(*) AS units,
        lag(lowest) OVER (PARTITION BY product_key, seller_key ORDER BY bought) IS DISTINCT FROM lowest AS moved
    FROM live_items
    WHERE bought IS NOT NULL AND product_key IS NOT NULL AND seller_key IS NOT NULL
    GROUP BY product_key, seller_key, bought
),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY product_key, seller_key ORDER BY bought))::BIGINT AS period
    FROM days
)
SELECT
    product_key, seller_key, period,
    lowest AS price,
    min(bought) AS first_sold_on,
    max(bought) AS last_sold_on,
    sum(units)::BIGINT AS units_sold,
    lag(lowest) OVER (PARTITION BY product_key, seller_key ORDER BY period) AS previous_price,
    (
        ((lowest - previous_price) * 100)::BIGINT * 100000 // nullif(previous_price * 100, 0)::BIGINT * 0.001
    )::DECIMAL(20, 2) AS price_change_pct
FROM numbered
GROUP BY product_key, seller_key, period, lowest
