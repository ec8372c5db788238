"""Order fulfillment and delivery reports. All order statuses are included, and durations are in calendar days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, when

from martwright.functions.dates import (
    days_between,
    days_late,
    days_to_deliver,
    date_from_key,
)
from martwright.functions.money import bucketise, percent, ratio
from martwright.model.warehouse import Source, open_warehouse
from martwright.reports.measures import (
    sum_over_bands,
    order_sales_measures,
    grand_total,
)
from martwright.schemas import DATE_KEYS

# Delivery bands by days late, as (exclusive upper bound, label) pairs.
LATENESS_BANDS = ((0, "Early"), (1, "On Time"), (8, "Late (1-7 days)"))
DELIVERY_KEYS = ("customer_delivered_date_key", "estimated_delivery_date_key")


def order_status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, items and revenue by status, most orders first. Status spellings are not normalised."""
    orders = open_warehouse(spark, source).orders("order_status")
    return (
        orders.groupBy("order_status")
        .agg(*order_sales_measures())
        .withColumn("grand_total", grand_total(orders, count("*")))
        .select(
            "order_status",
            col("orders").alias("total_orders"),
            col("items").alias("total_items"),
            col("revenue").alias("total_revenue"),
            percent("orders", "grand_total").alias("pct_of_orders"),
        )
        .orderBy(desc("total_orders"))
    )


def delivery_vs_estimate(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the items with the longest delay between estimated and actual delivery."""
    return (
        open_warehouse(spark, source)
        .items.filter(
            "estimated_delivery_date_key IS NOT NULL AND customer_delivered_date_key IS NOT NULL"
        )
        .withColumn("days_difference", days_late())
        .select(
            "order_id",
            "order_item_id",
            date_from_key("estimated_delivery_date_key").alias(
                "estimated_delivery_date"
            ),
            date_from_key("customer_delivered_date_key").alias("actual_delivery_date"),
            "days_difference",
            bucketise(col("days_difference"), LATENESS_BANDS, "Late (8+ days)").alias(
                "delivery_status"
            ),
            "order_status",
        )
        .orderBy(desc("days_difference"), "order_id", "order_item_id")
        .limit(limit)
    )


def on_time_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentages of delivered items that were on time and late against the estimated delivery date.

    Delivered items with no estimated date are included in the denominator but in neither output row.
    """
    delivered_orders = (
        open_warehouse(spark, source)
        .orders(*DELIVERY_KEYS)
        .filter("customer_delivered_date_key IS NOT NULL")
    )
    is_late = expr("customer_delivered_date_key > estimated_delivery_date_key")
    return (
        delivered_orders.groupBy(
            when(is_late, "Late")
            .when(~is_late, "On Time")
            .alias("delivery_performance")
        )
        .agg(*order_sales_measures())
        .withColumn("delivered_items", sum_over_bands("items"))
        .filter("delivery_performance IS NOT NULL")
        .select(
            "delivery_performance",
            "orders",
            "items",
            percent("items", "delivered_items").alias("pct_of_delivered"),
        )
    )


def fulfillment_cycle_time(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the items with the longest fulfillment time, with days per stage. An order appears once per item."""
    purchase_key, approval_key, pickup_key, delivery_key, _ = DATE_KEYS
    has_all_stage_dates = " AND ".join(
        f"{key} IS NOT NULL"
        for key in (purchase_key, approval_key, pickup_key, delivery_key)
    )
    return (
        open_warehouse(spark, source)
        .items.filter(has_all_stage_dates)
        .select(
            "order_id",
            "order_item_id",
            days_between(purchase_key, approval_key).alias("days_to_approve"),
            days_between(approval_key, pickup_key).alias("days_to_carrier_pickup"),
            days_between(pickup_key, delivery_key).alias("days_carrier_transit"),
            days_to_deliver().alias("total_fulfillment_days"),
        )
        .orderBy(desc("total_fulfillment_days"), "order_id", "order_item_id")
        .limit(limit)
        .drop("order_item_id")
    )


def shipping_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, items and revenue by days late, longest delay first. ``avg_order_value`` is per item."""
    return (
        open_warehouse(spark, source)
        .orders(*DELIVERY_KEYS)
        .filter("customer_delivered_date_key > estimated_delivery_date_key")
        .groupBy(days_late().alias("days_late"))
        .agg(*order_sales_measures())
        .select(
            "days_late",
            col("orders").alias("orders_delayed_by_x_days"),
            "items",
            ratio("revenue", "items").alias("avg_order_value"),
            col("revenue").alias("total_revenue_at_risk"),
        )
        .orderBy(desc("days_late"))
    )
