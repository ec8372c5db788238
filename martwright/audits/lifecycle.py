"""Audit the five order lifecycle timestamps for parse failures, consistency and date dimension coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    when,
)

from martwright.functions.parsing import is_non_empty
from martwright.model.calendar import with_calendar_days
from martwright.model.facts import add_lifecycle_date_keys
from martwright.model.warehouse import DELIVERED, Source, Warehouse, open_warehouse
from martwright.operators.acceptance import get_accepted_raw_rows, cast_columns
from martwright.operators.summaries import combine_summaries
from martwright.schemas import DATE_KEYS, DIM_DATE, LIFECYCLE_STAGES, ORDERS

UNMAPPED_COUNTS = {
    "order_purchase_timestamp": "unmapped_purchases",
    "order_approved_at": "unmapped_approvals",
    "order_delivered_carrier_date": "unmapped_carrier_deliveries",
    "order_delivered_customer_date": "unmapped_customer_deliveries",
    "order_estimated_delivery_date": "unmapped_estimates",
}


def order_lifecycle_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each accepted order's timestamps, date keys and number of unparseable timestamps."""
    non_null_count = expr(
        " + ".join(f"int({stage.staged} IS NOT NULL)" for stage in LIFECYCLE_STAGES)
    )
    staged = get_accepted_raw_rows(
        open_warehouse(spark, source).verdicts(ORDERS), ORDERS
    )
    return cast_columns(
        add_lifecycle_date_keys(staged).withColumn("filled_as_text", non_null_count),
        ORDERS,
    ).select(
        "order_id",
        *(col(stage.staged).alias(stage.moment) for stage in LIFECYCLE_STAGES),
        *DATE_KEYS,
        (col("filled_as_text") - non_null_count).alias("unreadable_values"),
    )


def lifecycle_inconsistencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each timestamp or status consistency check that an accepted order fails.

    These orders are loaded unchanged and appear in reports with negative or missing durations, so they
    should be reported to the source system.
    """
    warehouse = open_warehouse(spark, source)
    purchased, approved, picked_up, delivered, estimated_delivery = (
        col(stage.staged) for stage in LIFECYCLE_STAGES
    )
    checks = {
        "approved_before_purchase": approved < purchased,
        "picked_up_before_approval": picked_up < coalesce(approved, purchased),
        "delivered_before_pickup": delivered < coalesce(picked_up, approved, purchased),
        "promised_before_purchase": estimated_delivery.cast("date")
        < purchased.cast("date"),
        "delivered_without_date": (col("order_status") == DELIVERED)
        & delivered.isNull(),
        "cancelled_yet_delivered": warehouse.is_cancelled & delivered.isNotNull(),
    }
    violations = array_compact(
        array(*(when(is_violation, name) for name, is_violation in checks.items()))
    )
    return warehouse.accepted(ORDERS).select(
        "order_id", "order_status", explode(violations).alias("inconsistency")
    )


def get_lifecycle_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest lifecycle timestamp across all staged orders, accepted or not."""
    timestamp_columns = [stage.staged for stage in LIFECYCLE_STAGES]
    return cast_columns(orders, ORDERS).agg(
        F.min(least(*timestamp_columns)).alias("true_global_min"),
        F.max(greatest(*timestamp_columns)).alias("true_global_max"),
    )


def summarise_calendar(calendar: DataFrame) -> DataFrame:
    """Return one row with the date dimension's row count, first date and last date."""
    return calendar.agg(
        count("*").alias("total_records"),
        F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
    )


def calendar_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest staged timestamps with the date dimension's row count and date range."""
    warehouse = open_warehouse(spark, source)
    return combine_summaries(
        get_lifecycle_bounds(warehouse.staging[ORDERS]),
        summarise_calendar(warehouse[DIM_DATE]),
    )


def unmapped_lifecycle_dates(spark: SparkSession, source: Source) -> DataFrame:
    """For each lifecycle timestamp, count staged orders whose value is non-empty but has no date dimension match."""
    return count_unmapped(open_warehouse(spark, source), UNMAPPED_COUNTS)


def unmapped_purchase_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count unmapped purchase timestamps only, reading one of the five timestamp columns."""
    return count_unmapped(
        open_warehouse(spark, source), {"order_purchase_timestamp": "unmapped_orders"}
    )


def count_unmapped(warehouse: Warehouse, aliases: Mapping[str, str]) -> DataFrame:
    """Return one row with the per-column counts of non-empty values that have no date dimension match.

    ``aliases`` maps each staged column to check to the name of its output column.
    """
    stages = [stage for stage in LIFECYCLE_STAGES if stage.staged in aliases]
    orders = add_lifecycle_date_keys(warehouse.staging[ORDERS])
    return with_calendar_days(
        orders, [stage.date_key for stage in stages], warehouse[DIM_DATE]
    ).agg(
        *(
            count_if(
                is_non_empty(stage.staged) & isnull(f"{stage.date_key}_day")
            ).alias(aliases[stage.staged])
            for stage in stages
        )
    )
