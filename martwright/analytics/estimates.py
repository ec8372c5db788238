"""Approximate aggregates from fixed-size sketches, for queries where an exact result would shuffle every key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from martwright.functions.dates import days_to_deliver, month_from_key
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.summaries import SKETCH_BITS, merge_bucket
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_KEYS
from martwright.sources.store import publish_table

REACH_SKETCHES_TABLE = "customer_reach_sketches"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks this many keys has a count error below 0.04% of the total row count.
MAX_TRACKED_KEYS = 10_000


def approx_customer_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct purchasing customers by month and category, by month, by category, and overall.

    One HyperLogLog sketch is stored per month and category, so rollups do not need to rescan the fact table.
    """
    warehouse = open_warehouse(spark, source)
    sketches = (
        warehouse.describe(
            filter_dated_rows(warehouse.live_items), DIM_PRODUCTS, CATEGORY_COLUMN
        )
        .groupBy(
            month_from_key("purchase_date_key").alias("purchase_month"),
            col(CATEGORY_COLUMN).alias("category"),
        )
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
        )
    )
    return estimate_reach_from_sketches(
        publish_table(spark, target, REACH_SKETCHES_TABLE, sketches)
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the stored sketches, or any subset of them, into estimates at all four grouping levels."""
    approx_customers = hll_sketch_estimate(hll_union_agg("customers"))
    level = get(
        lit(["month_category", "month", "category", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("purchase_month", "category")
        .agg(
            level.alias("grouping_level"),
            F.sum("items").alias("items"),
            approx_customers.alias("approx_customers"),
        )
        .select(
            "grouping_level", "purchase_month", "category", "items", "approx_customers"
        )
    )


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 days from purchase to delivery for each customer state."""
    warehouse = open_warehouse(spark, source)
    orders = warehouse.orders(
        "customer_key", "purchase_date_key", "customer_delivered_date_key"
    )
    delivered_orders = filter_dated_rows(orders).filter(
        "customer_delivered_date_key IS NOT NULL"
    )
    quantiles = percentile_approx(
        days_to_deliver(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        warehouse.describe(delivered_orders, DIM_CUSTOMERS, "customer_state")
        .groupBy("customer_state")
        .agg(count("*").alias("orders"), quantiles.alias("days"))
        .selectExpr(
            "customer_state",
            "orders",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_dominant_keys(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters in one scan: sellers, products and customers with more than ``share`` of all items.

    The threshold is set 25% below ``share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * share
    sketch_size = max(MAX_TRACKED_KEYS, round(50 / share))
    return (
        open_warehouse(spark, source)
        .items.unpivot([], list(FACT_KEYS.values()), "column_name", "key")
        .groupBy("column_name", merge_bucket())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key, {sketch_size}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("fact_rows"),
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {int(1 / threshold) + 1}))",
            "fact_rows",
        )
        .toDF("column_name", "key_value", "approx_items", "fact_rows")
        .filter(
            isnotnull("key_value")
            & (col("approx_items") > threshold * col("fact_rows"))
        )
    )
