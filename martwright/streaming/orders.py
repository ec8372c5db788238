"""Streaming jobs for the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, datediff, lit

from martwright.functions.dates import hour_start
from martwright.functions.parsing import read_text, read_timestamp
from martwright.operators.changes import IS_DELETED
from martwright.operators.summaries import union_by_name
from martwright.plans.order_updates import latest_updates
from martwright.schemas import ORDER_UPDATES_SCHEMA, TEXT, TIMESTAMP, Table
from martwright.sources.store import TableStore
from martwright.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_stream_source,
)

ORDER_STATE = Table(
    "order_state",
    {
        "order_id": TEXT,
        "update_id": "bigint",
        "changed_at": TIMESTAMP,
        "order_status": TEXT,
        "estimated_date": "date",
        "delivered_date": "date",
        "days_late": "int",
    },
    key=("order_id",),
)
HOURLY_STATUS_COUNTS = Table(
    "hourly_status_counts",
    {"hour_start": TIMESTAMP, "order_status": TEXT, "update_count": "bigint"},
    key=("hour_start", "order_status"),
)


def stream_order_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's latest status and delivery delay, ignoring stale updates that arrive out of order."""
    feed = read_stream_source(
        spark, source, "order_updates", ORDER_UPDATES_SCHEMA, pace
    )
    updates = feed.rows.select(
        "order_id",
        "update_id",
        "changed_at",
        read_text("order_status").alias("order_status"),
        read_timestamp("order_estimated_delivery_date")
        .cast("date")
        .alias("estimated_date"),
        read_timestamp("order_delivered_customer_date")
        .cast("date")
        .alias("delivered_date"),
    )
    state = latest_updates(updates).withColumn(
        "days_late", datediff("delivered_date", "estimated_date")
    )
    return run_stream([feed], state, _upsert_order_states, ORDER_STATE, target, pace)


def stream_hourly_status_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct updates by event-time hour and status, regardless of when they arrive.

    An update is new if it has appeared only in the current micro-batch. Deduplicating with an aggregation
    combines duplicates before the shuffle, whereas ``dropDuplicates`` would send all rows of a hot key to one task.
    """
    feed = read_stream_source(
        spark, source, "order_updates", ORDER_UPDATES_SCHEMA, pace
    )
    new_updates = (
        feed.rows.withColumns(
            {
                "order_status": read_text("order_status"),
                "batch_time": current_timestamp(),
            }
        )
        .groupBy(
            "update_id", hour_start("changed_at").alias("hour_start"), "order_status"
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    return run_stream(
        [feed],
        new_updates,
        _increment_status_counts,
        HOURLY_STATUS_COUNTS,
        target,
        pace,
    )


def _upsert_order_states(store: TableStore, states: DataFrame) -> None:
    store.upsert(ORDER_STATE, states.withColumn(IS_DELETED, lit(False)))


def _increment_status_counts(store: TableStore, new_updates: DataFrame) -> None:
    partial_counts = union_by_name(
        [
            store.read_table(HOURLY_STATUS_COUNTS),
            new_updates.withColumn("update_count", lit(1)),
        ]
    )
    counts = partial_counts.groupBy(*HOURLY_STATUS_COUNTS.key).agg(
        F.sum("update_count").alias("update_count")
    )
    store.write_table(HOURLY_STATUS_COUNTS, counts)
