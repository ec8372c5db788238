"""Build the full warehouse or individual tables.

Every build follows write-audit-publish: it writes the tables, quarantines rejected rows, and reads the tables
back to validate them before publishing. Dirty input never fails a build, but a stored table that fails
validation or reconciliation does. Each table is accompanied by ``quarantine_<export>`` and
``reconciliation_<table>``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martwright.audits.lifecycle import unmapped_lifecycle_dates
from martwright.audits.reconciliation import cross_fact_mismatches
from martwright.audits.validation import (
    reconcile_table,
    reconcile_calendar,
    find_mismatches,
    raise_on_violations,
    rule_breaches,
)
from martwright.functions.money import total
from martwright.model.calendar import get_date_key_bounds
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.summaries import union_by_name
from martwright.plans.quarantine import (
    keep_verdicts,
    quarantine_table_name,
    write_quarantine,
)
from martwright.schemas import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_PRODUCTS,
    DIM_SELLERS,
    EXPORTS,
    FACT_ITEMS,
    FACT_PAYMENTS,
    FACTS,
    MODEL_TABLES,
    ORDERS,
    Export,
    Table,
)
from martwright.session import run_concurrently
from martwright.sources.csv_exports import stage_exports
from martwright.sources.scratch import scratch_scope
from martwright.sources.staging import Staging, has_staging, link_external_staging
from martwright.sources.store import TableStore, open_target

# Tables within a phase are written concurrently and read the output of earlier phases.
BUILD_PHASES = (
    (DIM_PRODUCTS, DIM_GEOLOCATION, DIM_DATE),
    (DIM_CUSTOMERS, DIM_SELLERS),
    FACTS,
)

UNMAPPED_DATES = "unmapped_lifecycle_dates"
MISMATCHES = "cross_fact_mismatches"


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    expected_rows: Mapping[str, int] | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage the eight CSV exports in the ``source`` directory and build the full model.

    Staging and model tables are published together. Returns each model table's row count and monetary totals.
    """
    store = open_target(spark, target, "warehouse")
    stage_exports(store, source, expected_rows, csv_options)
    build_tables(Staging(store), store, MODEL_TABLES)
    store.publish()
    return compute_table_totals(store)


def build_from_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the full model from existing staging tables, which the warehouse continues to reference.

    After ``load_staging``, this is the second half of :func:`build_warehouse`, so a failed build needs no reload.
    Passing a warehouse as both source and target revalidates it, including any merged deliveries.
    """
    store = open_target(spark, target, "warehouse")
    link_external_staging(store, source)
    build_tables(Staging(store), store, MODEL_TABLES)
    store.publish()
    return compute_table_totals(store)


def dim_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the product dimension: typed attributes and an English category with fallbacks."""
    return _build_single_table(spark, source, target, DIM_PRODUCTS)


def dim_geolocation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the geolocation dimension: source coordinates aggregated to one row per zip prefix."""
    return _build_single_table(spark, source, target, DIM_GEOLOCATION)


def dim_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the customer dimension, with coordinates denormalized to avoid downstream joins."""
    return _build_single_table(spark, source, target, DIM_CUSTOMERS)


def dim_sellers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the seller dimension, with coordinates denormalized to avoid downstream joins."""
    return _build_single_table(spark, source, target, DIM_SELLERS)


def dim_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the date dimension, spanning the earliest to the latest date in the staged orders."""
    return _build_single_table(spark, source, target, DIM_DATE)


def fact_order_items(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the item fact table: one row per unit sold, with its order's customer, status and five dates."""
    return _build_single_table(spark, source, target, FACT_ITEMS)


def fact_order_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the payment fact table: one row per payment, with its order's customer and purchase date."""
    return _build_single_table(spark, source, target, FACT_PAYMENTS)


def store_tables(
    warehouse: Warehouse, store: TableStore, tables: Sequence[Table]
) -> None:
    """Write dimensions and then facts, pointing ``warehouse`` at each stored table once it is written."""

    def write_table(table: Table) -> None:
        warehouse.use_stored(table, store.write_table(table, warehouse[table]))

    for phase in BUILD_PHASES:
        run_concurrently(
            store.spark,
            [partial(write_table, table) for table in phase if table in tables],
        )


@scratch_scope()
def build_tables(
    staging: Mapping[Export, DataFrame], store: TableStore, tables: Sequence[Table]
) -> None:
    """Write ``tables``, quarantine rejected rows and validate the output, without publishing."""
    spark, warehouse = store.spark, Warehouse(staging)
    # The date dimension uses all orders, accepted or not, so it has no rows to quarantine.
    input_exports = {
        export for table in tables if table is not DIM_DATE for export in table.inputs
    }
    exports = [export for export in EXPORTS if export in input_exports]
    keep_verdicts(spark, warehouse, exports)
    quarantine_writes = [
        partial(write_quarantine, warehouse, store, export) for export in exports
    ]
    run_concurrently(
        spark, [partial(store_tables, warehouse, store, tables), *quarantine_writes]
    )

    checks = [partial(validate, warehouse, table) for table in tables]
    checks += [partial(reconcile, warehouse, store, table) for table in tables]
    if DIM_DATE in tables:
        checks.append(
            lambda: store.write(
                UNMAPPED_DATES, unmapped_lifecycle_dates(spark, warehouse)
            )
        )
    if set(FACTS) & set(tables) and all(store.holds(fact.name) for fact in FACTS):
        checks.append(
            lambda: store.write(
                MISMATCHES, cross_fact_mismatches(spark, Warehouse(staging, store))
            )
        )
    run_concurrently(spark, checks)


def open_or_build_warehouse(
    spark: SparkSession, source: str, target: str | None, tables: Sequence[Table]
) -> TableStore:
    """Open the warehouse at ``target``, building any of ``tables`` that are missing.

    If the warehouse has no staging tables yet, it is linked to those in ``source``.
    """
    store = open_target(spark, target, "warehouse")
    missing = [table for table in tables if not store.holds(table.name)]
    if not has_staging(store):
        link_external_staging(store, source)
    if missing:
        build_tables(Staging(store), store, missing)
        store.publish()
    return store


def compute_table_totals(store: TableStore) -> DataFrame:
    """Return the row count of each model table, plus monetary totals for the two fact tables."""
    totals = []
    for table in MODEL_TABLES:
        amounts = table.export.amounts if table in FACTS else ()
        sums = (
            total(amount).alias(name)
            for amount, name in zip(amounts, ("total_amount", "total_freight"))
        )
        label = lit(table.name).alias("table_name")
        totals.append(
            store.read_table(table).agg(label, count("*").alias("row_count"), *sums)
        )
    return union_by_name(totals)


def validate(warehouse: Warehouse, table: Table) -> None:
    """Raise if a table repeats a key, lacks a required value or has a date outside the calendar."""
    find_violations = partial(
        rule_breaches,
        table,
        warehouse[table],
        warehouse[DIM_DATE] if table.date_keys else None,
    )
    if find_violations(hashed=True).collect():
        raise_on_violations(find_violations())


def reconcile(
    warehouse: Warehouse,
    store: TableStore,
    table: Table,
    bounds: DataFrame | None = None,
) -> None:
    """Write a table's reconciliation and raise on any mismatch. ``bounds`` is the staged date range, if known."""
    if table is DIM_DATE:
        bounds = (
            get_date_key_bounds(warehouse.staging[ORDERS]) if bounds is None else bounds
        )
        reconciliation = reconcile_calendar(table, bounds, warehouse[table])
    else:
        quarantined = store.read(quarantine_table_name(table.export))
        reconciliation = reconcile_table(
            table, warehouse.staging[table.export], quarantined, warehouse[table]
        )
    raise_on_violations(
        find_mismatches(store.write(reconciliation_table_name(table), reconciliation))
    )


def reconciliation_table_name(table: Table) -> str:
    return f"reconciliation_{table.name}"


def _build_single_table(
    spark: SparkSession, source: Source, target: str | None, table: Table
) -> DataFrame:
    store = open_target(spark, target, table.name)
    build_tables(open_warehouse(spark, source).staging, store, [table])
    store.publish()
    return store.read_table(table)
