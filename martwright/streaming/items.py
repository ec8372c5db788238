"""Streaming jobs for order items. Orders are read from a static staging table.

Validation runs the batch aggregation on a stream: the state tracks the versions of every key, and each
micro-batch emits results only for the keys it touched. A key with conflicting versions is permanently deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    min_by,
    struct,
    when,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import total
from martwright.model.facts import build_item_fact
from martwright.model.warehouse import Warehouse, open_warehouse
from martwright.operators.acceptance import (
    CONFLICT,
    NO_ORDER,
    UNUSABLE,
    blanks_to_null,
    get_conflicting_rows,
    is_valid_row,
    validate_keys,
    get_orphaned_rows,
    cast_columns,
)
from martwright.operators.changes import IS_DELETED, apply_changes
from martwright.operators.joins import lookup, push_down_key_filter
from martwright.operators.sieve import bloom_filter_matches
from martwright.operators.summaries import union_by_name
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import FACT_ITEMS, ITEMS, ORDERS, TEXT, TOTAL, FactLayout, Table
from martwright.session import run_concurrently
from martwright.sources.layout import MONTH_COLUMN, with_purchase_month
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore, conform_to_schema
from martwright.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_stream_source,
)

ORDER_HEADERS_TABLE = "stream_order_headers"
ITEM_QUARANTINE = Table(
    "quarantine_streamed_items",
    dict.fromkeys([*ITEMS.columns, "outcome"], TEXT),
    key=tuple(ITEMS.columns),
)
COUNTED_ITEMS = Table(
    "daily_revenue_items",
    {
        column: FACT_ITEMS.types[column]
        for column in (*ITEMS.key, "purchase_date_key", *ITEMS.amounts)
    },
    key=ITEMS.key,
    layout=FactLayout(("purchase_date_key",)),
)
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "purchase_date": "date",
        "total_orders": "bigint",
        "total_items": "bigint",
        "total_price": TOTAL,
        "total_freight": TOTAL,
        "total_revenue": TOTAL,
    },
    key=("purchase_date",),
)


def stream_item_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert into the item fact table as item files arrive, without reading previously stored items.

    Invalid, conflicting and orphaned rows are deduplicated and written to a quarantine table.
    """
    warehouse = open_warehouse(spark, source)
    item_stream = read_stream_source(spark, source, ITEMS.name, ITEMS.schema, pace)
    items = blanks_to_null(item_stream.rows, ITEMS)
    earliest = min_by(struct(*ITEMS.columns), "arrived_at").alias("earliest")
    validation_results = validate_keys(
        items.withColumn("arrived_at", current_timestamp()), ITEMS, earliest
    )
    validation_results = validation_results.withColumn(
        "earliest", when(col("in_conflict"), col("earliest"))
    )

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        batch_results = batch.filter("arrived IS NULL")
        raw_rows = batch.filter("arrived IS NOT NULL").select("arrived.*")
        orders = lookup_order_headers(store, warehouse, batch_results)
        writes = {
            FACT_ITEMS: build_item_fact(_build_item_changes(batch_results), orders),
            ITEM_QUARANTINE: _build_quarantine_changes(batch_results, raw_rows, orders),
        }
        run_concurrently(
            spark,
            [
                partial(store.upsert, table, changes)
                for table, changes in writes.items()
            ],
        )

    # Union the raw rows with the validation results, because the state cannot hold every version of a key.
    with_raw_rows = union_by_name(
        [validation_results, items.select(struct("*").alias("arrived"))]
    )
    return run_stream(
        [item_stream], with_raw_rows, apply_batch, FACT_ITEMS, target, pace
    )


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update revenue from live orders by purchase date, including arbitrarily late items.

    Each micro-batch subtracts the affected orders' previous values from the daily totals and adds their new
    values. Each order has a single purchase date, so the distinct order count also stays exact.
    """
    warehouse = open_warehouse(spark, source)
    item_stream = read_stream_source(spark, source, ITEMS.name, ITEMS.schema, pace)

    def apply_batch(store: TableStore, validation_results: DataFrame) -> None:
        live_orders = filter_dated_rows(
            lookup_order_headers(store, warehouse, validation_results)
        ).filter(warehouse.is_live)
        changes = materialize(
            conform_to_schema(
                lookup(
                    _build_item_changes(validation_results), live_orders, "order_id"
                ),
                COUNTED_ITEMS,
                IS_DELETED,
            )
        )
        previous_items = _read_counted_items(store, changes)
        updated_items = apply_changes(previous_items, changes, ITEMS.key)
        daily_totals = (
            union_by_name(
                [
                    store.read_table(DAILY_REVENUE),
                    _aggregate_daily_deltas(updated_items, 1),
                    _aggregate_daily_deltas(previous_items, -1),
                ]
            )
            .groupBy("purchase_date")
            .agg(
                *(
                    F.sum(measure).alias(measure)
                    for measure in DAILY_REVENUE.columns[1:]
                )
            )
            .filter("total_items > 0")
        )
        writes = [
            partial(store.write_table, DAILY_REVENUE, daily_totals),
            partial(store.upsert, COUNTED_ITEMS, changes),
        ]
        run_concurrently(spark, writes)

    return run_stream(
        [item_stream],
        validate_keys(item_stream.rows, ITEMS),
        apply_batch,
        DAILY_REVENUE,
        target,
        pace,
    )


def lookup_order_headers(
    store: TableStore, warehouse: Warehouse, items: DataFrame
) -> DataFrame:
    """Prefilter order headers for a join with the materialized ``items``. May include false positives.

    The first batch persists all headers, sorted by order ID, for reuse across batches and restarts. Small
    batches push their order IDs down to the scan to skip most headers; large batches do one full scan.
    """
    if not store.holds(ORDER_HEADERS_TABLE):
        warehouse = warehouse.copy()
        warehouse.keep_verdicts(ORDERS)
        store.write(
            ORDER_HEADERS_TABLE,
            warehouse.headers.repartitionByRange("order_id").sortWithinPartitions(
                "order_id"
            ),
        )
    order_ids = items.select("order_id")
    return bloom_filter_matches(
        push_down_key_filter(store.read(ORDER_HEADERS_TABLE), order_ids), order_ids
    )


def _build_item_changes(validation_results: DataFrame) -> DataFrame:
    return cast_columns(
        validation_results.selectExpr(*ITEMS.columns, f"in_conflict AS {IS_DELETED}"),
        ITEMS,
    )


def _build_quarantine_changes(
    validation_results: DataFrame, raw_rows: DataFrame, headers: DataFrame
) -> DataFrame:
    rows_by_outcome = (
        (UNUSABLE, raw_rows.filter(~is_valid_row(ITEMS))),
        (CONFLICT, validation_results.filter("in_conflict").select("earliest.*")),
        (CONFLICT, get_conflicting_rows(raw_rows, validation_results, ITEMS)),
        (
            NO_ORDER,
            get_orphaned_rows(validation_results, ITEMS, headers.select("order_id")),
        ),
    )
    rejected = union_by_name(
        rows.withColumn("outcome", lit(outcome)) for outcome, rows in rows_by_outcome
    )
    return rejected.distinct().withColumn(IS_DELETED, lit(False))


def _read_counted_items(store: TableStore, changes: DataFrame) -> DataFrame:
    """Read the items already counted for the orders in ``changes``, pruning partitions by purchase month."""
    if not store.holds(COUNTED_ITEMS.name):
        return store.read_table(COUNTED_ITEMS)
    months = [
        month
        for (month,) in with_purchase_month(changes)
        .select(MONTH_COLUMN)
        .distinct()
        .collect()
    ]
    counted_items = store.read(
        COUNTED_ITEMS.name, keys=changes.select("order_id").distinct()
    )
    return counted_items.filter(col(MONTH_COLUMN).isin(months)).drop(MONTH_COLUMN)


def _aggregate_daily_deltas(items: DataFrame, sign: int) -> DataFrame:
    return items.groupBy(date_from_key("purchase_date_key").alias("purchase_date")).agg(
        (sign * count_distinct("order_id")).alias("total_orders"),
        (sign * count("*")).alias("total_items"),
        total(f"{sign} * price").alias("total_price"),
        total(f"{sign} * freight_value").alias("total_freight"),
        total(f"{sign} * (price + freight_value)").alias("total_revenue"),
    )
