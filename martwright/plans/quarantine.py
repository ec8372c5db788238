"""Quarantine rows that were not loaded into the model, along with the rejection reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from martwright.functions.money import total
from martwright.functions.parsing import parse_as
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.acceptance import LOADED
from martwright.operators.summaries import union_by_name
from martwright.schemas import AMOUNT, EXPORTS, Export, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableStore, open_target


def quarantine_table_name(export: Export) -> str:
    return f"quarantine_{export.name}"


def keep_verdicts(
    spark: SparkSession, warehouse: Warehouse, exports: Sequence[Export]
) -> None:
    """Validate the keys of ``exports`` once and retain the results for downstream steps."""
    run_concurrently(
        spark,
        [partial(warehouse.keep_verdicts, export) for export in exports if export.key],
    )


def with_validated_inputs(
    spark: SparkSession, source_warehouse: Warehouse, tables: Sequence[Table]
) -> Warehouse:
    """Return a copy of the warehouse with input validation precomputed for any of ``tables`` not yet stored."""
    warehouse = source_warehouse.copy()
    input_exports = {
        export
        for table in tables
        if not warehouse.is_stored(table)
        for export in table.inputs
    }
    keep_verdicts(
        spark, warehouse, [export for export in EXPORTS if export in input_exports]
    )
    return warehouse


def write_quarantine(warehouse: Warehouse, store: TableStore, export: Export) -> None:
    """Write the export's rejected rows with their raw text, ``outcome`` and ``row_count``."""
    store.write(quarantine_table_name(export), warehouse.rejected(export))


def rejected_row_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine all rejected rows and return staged row counts and amounts by table and outcome.

    Loaded totals are computed as staged minus quarantined, so most rows only need to be scanned.
    """
    warehouse = Warehouse(open_warehouse(spark, source).staging)
    store = open_target(spark, target, "quarantine")
    with scratch_scope():
        keep_verdicts(spark, warehouse, EXPORTS)
        run_concurrently(
            spark,
            [partial(write_quarantine, warehouse, store, export) for export in EXPORTS],
        )
    store.publish()

    entries = []
    for export in EXPORTS:
        quarantined = store.read(quarantine_table_name(export))
        amount = (
            parse_as(export.amounts[0], AMOUNT)
            if export.amounts
            else lit(None).cast(AMOUNT)
        )
        columns = (lit(export.name).alias("table_name"), amount.alias("amount"))
        staged_counts = expr(f"stack(1, '{LOADED}', 1L) AS (outcome, rows)")
        adjustments = expr(
            f"stack(2, '{LOADED}', -row_count, outcome, row_count) AS (outcome, rows)"
        )
        entries += [
            warehouse.staging[export].select(*columns, staged_counts),
            quarantined.select(*columns, adjustments),
        ]
    return (
        union_by_name(entries)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            total("amount * rows").alias("total_amount"),
        )
        .filter("row_count > 0")
    )
