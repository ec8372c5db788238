"""Reconcile a stream of items against a stream of payments.

A stream-stream join would pair every item of an order with every payment and could not retract rows that
later conflict. Instead, one stateful aggregation sums the valid rows of each order and a second detects
duplicate keys. *Corrections* for those keys subtract the overcounted values. Duplicate keys are rare, so
each micro-batch reads a small corrections table rather than the full history of items and payments.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.audits.reconciliation import ONE_CENT
from martwright.functions.parsing import parse_as
from martwright.operators.acceptance import is_valid_row, validate_keys
from martwright.operators.changes import IS_DELETED, apply_changes
from martwright.operators.summaries import union_by_name
from martwright.schemas import (
    AMOUNT,
    ITEMS,
    PAYMENTS,
    TEXT,
    TOTAL,
    INTEGER,
    Export,
    Table,
)
from martwright.session import run_concurrently
from martwright.sources.store import TableStore
from martwright.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_stream_source,
)

SIDES = {"items": ITEMS, "payments": PAYMENTS}
MEASURES = {
    "items_rows": "bigint",
    "items_total": TOTAL,
    "payments_rows": "bigint",
    "payments_total": TOTAL,
}

CORRECTIONS = Table(
    "settlement_corrections",
    {"order_id": TEXT, "side": TEXT, "number": INTEGER, **MEASURES},
    key=("order_id", "side", "number"),
)
SETTLEMENTS = Table(
    "order_settlements",
    {
        "order_id": TEXT,
        "items_total": TOTAL,
        "payments_total": TOTAL,
        "settlement": TEXT,
    },
    key=("order_id",),
)


def stream_payment_matching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's settlement status: matched, underpaid, overpaid, or missing items or payments.

    Only items and payments that pass validation are counted. They may arrive in any order and with any delay.
    """
    sources = [
        read_stream_source(spark, source, export.name, export.schema, pace)
        for export in SIDES.values()
    ]
    measure_streams, corrections = [], []
    for (side, export), stream in zip(SIDES.items(), sources):
        valid_rows = stream.rows.filter(is_valid_row(export))
        valid_rows = valid_rows.withColumn(
            "amount", sum(parse_as(column, AMOUNT) for column in export.amounts)
        )
        measure_streams.append(
            valid_rows.selectExpr(
                "order_id", f"1 AS {side}_rows", f"amount AS {side}_total"
            )
        )
        corrections.append(_compute_duplicate_corrections(valid_rows, side, export))
    raw_totals = (
        union_by_name(measure_streams).groupBy("order_id").agg(*_sum_measures())
    )
    return run_stream(
        sources,
        union_by_name([raw_totals, *corrections]),
        _apply_settlement_batch,
        SETTLEMENTS,
        target,
        pace,
    )


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def _compute_duplicate_corrections(
    valid_rows: DataFrame, side: str, export: Export
) -> DataFrame:
    """Compute deltas per duplicate key so that exact duplicates count once and conflicting rows are excluded."""
    validation_results = validate_keys(
        valid_rows,
        export,
        F.sum("amount").alias("summed"),
        F.max("amount").alias("single"),
    )
    return validation_results.filter("row_count > 1").selectExpr(
        "order_id",
        f"'{side}' AS side",
        f"int({export.key[1]}) AS number",
        f"if(in_conflict, 0, 1) - row_count AS {side}_rows",
        f"if(in_conflict, 0, single) - summed AS {side}_total",
    )


def _apply_settlement_batch(store: TableStore, batch: DataFrame) -> None:
    raw_totals = batch.filter("side IS NULL")
    new_corrections = batch.filter("side IS NOT NULL").withColumn(
        IS_DELETED, lit(False)
    )
    existing_corrections = store.read_table(
        CORRECTIONS, keys=raw_totals.select("order_id")
    )
    amount_due = col("items_total")
    amount_paid = col("payments_total")
    settlement = (
        when(amount_due.isNull(), "no_items")
        .when(amount_paid.isNull(), "no_payment")
        .when(F.abs(amount_due - amount_paid) <= ONE_CENT, "matched")
        .when(amount_paid < amount_due, "underpaid")
        .otherwise("overpaid")
    )
    orders = (
        union_by_name(
            [
                raw_totals,
                apply_changes(existing_corrections, new_corrections, CORRECTIONS.key),
            ]
        )
        .groupBy("order_id")
        .agg(*_sum_measures())
        .withColumns(
            {
                f"{side}_total": expr(f"if({side}_rows > 0, {side}_total, NULL)")
                for side in SIDES
            }
        )
        .withColumns(
            {
                "settlement": settlement,
                IS_DELETED: amount_due.isNull() & amount_paid.isNull(),
            }
        )
    )
    writes = [
        partial(store.upsert, SETTLEMENTS, orders),
        partial(store.upsert, CORRECTIONS, new_corrections),
    ]
    run_concurrently(store.spark, writes)
