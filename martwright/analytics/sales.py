"""Revenue over time, for the marketplace and for each seller."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    month,
    quarter,
    unix_date,
    when,
    year,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import total
from martwright.model.warehouse import Source, open_warehouse
from martwright.reports.measures import filter_dated_rows, item_sales_measures
from martwright.schemas import TOTAL


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up live sales by month, quarter, year and grand total in one pass. Distinct customer counts are exact."""
    day = date_from_key("purchase_date_key")
    periods = {
        "year": year(day),
        "quarter": quarter(day).cast("tinyint"),
        "month": month(day).cast("tinyint"),
    }
    grain = coalesce(
        *(when(isnotnull(period), period) for period in reversed(periods)), lit("total")
    )
    return (
        filter_dated_rows(
            open_warehouse(spark, source).live_orders(
                "customer_key", "purchase_date_key"
            )
        )
        .withColumns(periods)
        .rollup(*periods)
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_key").alias("unique_customers"),
            F.sum("items").alias("total_items"),
            total("price").alias("total_price"),
            total("freight").alias("total_freight"),
            total("revenue").alias("total_revenue"),
        )
        .select(grain.alias("period_type"), "*")
    )


def seller_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's daily, trailing 30-day and cumulative sales for every day with a sale.

    Each order has one purchase date, so daily order counts are additive. The windows run over daily aggregates,
    so partition size is bounded by the number of days regardless of a seller's volume.
    """
    by_day = Window.partitionBy("seller_key").orderBy(unix_date("purchase_date"))
    trailing_30d = by_day.rangeBetween(-29, 0)
    cumulative = by_day.rangeBetween(Window.unboundedPreceding, 0)
    return (
        filter_dated_rows(open_warehouse(spark, source).live_items)
        .filter("seller_key IS NOT NULL")
        .groupBy(
            "seller_key", date_from_key("purchase_date_key").alias("purchase_date")
        )
        .agg(*item_sales_measures())
        .select(
            "seller_key",
            "purchase_date",
            col("revenue").alias("day_revenue"),
            F.sum("revenue").over(trailing_30d).cast(TOTAL).alias("revenue_30d"),
            F.sum("orders").over(trailing_30d).alias("orders_30d"),
            F.sum("revenue").over(cumulative).cast(TOTAL).alias("revenue_to_date"),
        )
    )
