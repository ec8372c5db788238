SELECT *, stg_count - dim_count AS difference
FROM (
    VALUES
        ('dim_products', (SELECT count(*) FROM stg_products), (SELECT count(*) FROM dim_products)),
        ('dim_customers', (SELECT count(*) FROM stg_customers), (SELECT count(*) FROM dim_customers)),
        ('dim_sellers', (SELECT count(*) FROM stg_sellers), (SELECT count(*) FROM dim_sellers))
) AS counts (table_name, stg_count, dim_count)
