"""Customer acquisition, purchase frequency, geography and churn reports. A customer is an account, not a person."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    when,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import bucketise, percent, ratio, total
from martwright.model.warehouse import Source, open_warehouse
from martwright.reports.measures import (
    sum_over_bands,
    filter_dated_rows,
    month_labels,
    order_sales_measures,
    purchase_month,
)
from martwright.schemas import DIM_CUSTOMERS

# Recency is measured against an explicit as-of date rather than the current date, so reports are reproducible.
DEFAULT_AS_OF = date(2018, 10, 15)

# Customer bands by order count and by days since the last order, as (exclusive upper bound, label) pairs.
PURCHASE_BANDS = ((2, "One-time"), (6, "2-5 purchases"), (11, "6-10 purchases"))
RECENCY_BANDS = (
    (30, "Active (0-30 days)"),
    (90, "At Risk (31-90 days)"),
    (180, "Dormant (91-180 days)"),
)


def customer_acquisition(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customers and orders of any status per purchase month, oldest first.

    ``new_customer_acquisitions`` counts every customer active in the month, including returning customers.
    ``cohort_retention`` counts true first-time buyers.
    """
    return (
        filter_dated_rows(
            open_warehouse(spark, source).orders("customer_key", "purchase_date_key")
        )
        .groupBy(purchase_month())
        .agg(
            count_distinct("customer_key").alias("new_customer_acquisitions"),
            count("*").alias("orders_in_month"),
        )
        .select(*month_labels(), "new_customer_acquisitions", "orders_in_month")
        .orderBy("year", "month")
    )


def repeat_purchase_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Segment customers by their number of non-cancelled orders with a purchase date, largest segment first.

    Percentages are relative to all customers who ever ordered, so they sum to less than 100 if some have only
    cancelled orders. Orders with a null customer key count as one extra customer in a segment, but are excluded
    from the denominator.
    """
    warehouse = open_warehouse(spark, source)
    purchase_count = count_if(warehouse.is_live & isnotnull("purchase_date_key"))
    orders = warehouse.orders("customer_key", "purchase_date_key", "order_status")
    customers = orders.groupBy("customer_key").agg(purchase_count.alias("purchases"))
    segment = when(
        col("purchases") > 0,
        bucketise(col("purchases"), PURCHASE_BANDS, "11+ purchases"),
    )
    return (
        customers.groupBy(segment.alias("customer_segment"))
        .agg(
            count("*").alias("customer_count"),
            count("customer_key").alias("identified"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumn("all_customers", sum_over_bands("identified"))
        .filter("customer_segment IS NOT NULL")
        .select(
            "customer_segment",
            "customer_count",
            percent("customer_count", "all_customers").alias("pct_of_customers"),
            ratio("purchases", "customer_count").alias("avg_purchases_per_customer"),
        )
        .orderBy(desc("customer_count"))
    )


def customer_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers, orders and revenue by location, highest revenue first.

    Locations are grouped by state, city name as spelled and zip prefix coordinates, so a city can have many rows.
    """
    warehouse = open_warehouse(spark, source)
    location_columns = ("customer_state", "customer_city", "latitude", "longitude")
    customers = (
        warehouse.live_orders("customer_key")
        .groupBy("customer_key")
        .agg(*order_sales_measures())
    )
    return (
        warehouse.describe(customers, DIM_CUSTOMERS, *location_columns)
        .groupBy(*location_columns)
        .agg(
            count("*").alias("unique_customers"),
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
        )
        .selectExpr(
            "customer_state",
            "customer_city",
            "unique_customers",
            "total_orders",
            "total_revenue",
            "CAST(latitude AS decimal(11,4)) AS latitude",
            "CAST(longitude AS decimal(11,4)) AS longitude",
        )
        .orderBy(desc("total_revenue"))
    )


def customer_lifetime_value(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the top customers by total spend. ``avg_order_value`` is per item, despite its name."""
    warehouse = open_warehouse(spark, source)
    customers = (
        filter_dated_rows(warehouse.live_orders("customer_key", "purchase_date_key"))
        .groupBy("customer_key")
        .agg(*order_sales_measures(), F.max("purchase_date_key").alias("last_purchase"))
    )
    customer_columns = ("customer_id", "customer_city", "customer_state")
    return (
        warehouse.describe(customers, DIM_CUSTOMERS, *customer_columns)
        .select(
            *customer_columns,
            col("orders").alias("total_orders"),
            col("revenue").alias("lifetime_value"),
            ratio("revenue", "items").alias("avg_order_value"),
            date_from_key("last_purchase").alias("last_purchase_date"),
        )
        .orderBy(desc("lifetime_value"), "customer_id")
        .limit(limit)
    )


def customer_churn(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Segment customers by the days between their last purchase and ``as_of``, largest segment first.

    Upper bounds are exclusive: days 30, 90 and 180 fall into the next band, despite the labels.
    """
    customers = (
        filter_dated_rows(
            open_warehouse(spark, source).live_orders(
                "customer_key", "purchase_date_key"
            )
        )
        .groupBy("customer_key")
        .agg(F.max("purchase_date_key").alias("last_purchase"))
    )
    recency_days = datediff(lit(as_of), date_from_key("last_purchase"))
    return (
        customers.groupBy(
            bucketise(recency_days, RECENCY_BANDS, "Churned (180+ days)").alias(
                "customer_status"
            )
        )
        .agg(count("*").alias("customer_count"))
        .withColumn("all_customers", sum_over_bands("customer_count"))
        .select(
            "customer_status",
            "customer_count",
            percent("customer_count", "all_customers").alias("pct_of_customers"),
        )
        .orderBy(desc("customer_count"))
    )
