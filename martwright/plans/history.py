"""SCD Type 2 history of customers, sellers and products, for point-in-time sales attribution."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import coalesce_zero
from martwright.model.facts import item_aggregations
from martwright.operators.changes import IS_DELETED
from martwright.operators.summaries import union_by_name
from martwright.plans.build import open_or_build_warehouse
from martwright.plans.delivery import apply_delivery
from martwright.schemas import FACT_ITEMS, FACT_KEYS, MODEL_TABLES, TEXT, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.staging import read_export_lines
from martwright.sources.store import TableStore

# Coordinates are averages that shift with every new geolocation record, so they are updated in place (SCD Type 1).
UNVERSIONED_COLUMNS = ("latitude", "longitude")
SCD_COLUMN_TYPES = {
    "version": "int",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    "changed_columns": TEXT,
}
HISTORY_TABLES = {
    dimension: Table(
        f"history_{dimension.name}",
        dimension.types | SCD_COLUMN_TYPES,
        key=(*dimension.key, "version"),
    )
    for dimension in FACT_KEYS
}


def dimension_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    effective: date = date(2018, 10, 15),
) -> DataFrame:
    """Merge the delivery in ``source`` as of the ``effective`` date and return every version with its sales.

    If ``target`` has no warehouse, one is first built from the staging tables in ``source``. ``valid_to`` is
    exclusive. Items are counted regardless of status, and undated items are attributed to the first version.
    """
    store = open_or_build_warehouse(spark, source, target, MODEL_TABLES)
    if not all(store.holds(history.name) for history in HISTORY_TABLES.values()):
        record_versions(store, effective)
    apply_delivery(store, read_export_lines(spark, source))
    record_versions(store, effective)
    return union_by_name(
        _aggregate_sales_by_version(store, dimension) for dimension in HISTORY_TABLES
    )


@scratch_scope()
def record_versions(store: TableStore, effective: date) -> None:
    """Sync each ``history_<dimension>`` table with its dimension, and publish if anything changed.

    Only changes are upserted, so the operation is idempotent. A version's ``valid_from`` is never earlier than
    that of the previous version.
    """

    def upsert_history(dimension: Table) -> bool:
        changes = _compute_version_changes(store, dimension, effective)
        needs_upsert = not (
            store.holds(HISTORY_TABLES[dimension].name) and changes.isEmpty()
        )
        if needs_upsert:
            store.upsert(HISTORY_TABLES[dimension], changes)
        return needs_upsert

    if any(
        run_concurrently(
            store.spark,
            [partial(upsert_history, dimension) for dimension in HISTORY_TABLES],
        )
    ):
        store.publish()


def _compute_version_changes(
    store: TableStore, dimension: Table, effective: date
) -> DataFrame:
    key, *attributes = dimension.columns
    current = (
        store.read_table(HISTORY_TABLES[dimension])
        .filter("is_current")
        .select(key, struct("*").alias("known"))
    )
    change_flags = {
        name: expr(f"NOT {name} <=> known.{name}") for name in sorted(attributes)
    }
    changed_cols = concat_ws(
        ",",
        *(
            when(flag, name)
            for name, flag in change_flags.items()
            if name not in UNVERSIONED_COLUMNS
        ),
    )
    diff = (
        store.read_table(dimension)
        .join(current, key, "left")
        .filter(greatest(isnull("known"), *change_flags.values()))
        .withColumn("changed", when(isnotnull("known"), changed_cols))
        .withColumn("day", greatest(lit(effective), "known.valid_from"))
    )
    if store.holds(HISTORY_TABLES[dimension].name):
        diff = materialize(diff)
    superseded = diff.filter("changed != ''")
    upserts = [
        diff.filter("changed IS NULL").selectExpr(*dimension.columns, "1 AS version"),
        diff.filter("changed = ''").select(
            *dimension.columns, *(f"known.{name}" for name in SCD_COLUMN_TYPES)
        ),
        superseded.selectExpr("known.* EXCEPT (valid_to)", "day AS valid_to"),
        superseded.selectExpr(
            *dimension.columns,
            "known.version + 1 AS version",
            "day AS valid_from",
            "changed AS changed_columns",
        ),
    ]
    return union_by_name(upserts).withColumns(
        {"is_current": isnull("valid_to"), IS_DELETED: lit(False)}
    )


def _aggregate_sales_by_version(store: TableStore, dimension: Table) -> DataFrame:
    versions = store.read_table(HISTORY_TABLES[dimension]).selectExpr(
        f"{dimension.key[0]} AS natural_key", *SCD_COLUMN_TYPES
    )
    # All dates between consecutive deliveries map to the same version, so pre-aggregate them before the shuffle.
    start_dates = versions.agg(collect_set("valid_from")).scalar()
    sales = (
        store.read_table(FACT_ITEMS)
        .withColumns(
            {"bought": date_from_key("purchase_date_key"), "starts": start_dates}
        )
        .withColumn("day", expr("array_max(filter(starts, start -> start <= bought))"))
        .groupBy(col(FACT_KEYS[dimension]).alias("sold_key"), "day")
        .agg(*item_aggregations())
    )
    in_valid_range = "(version = 1 OR day >= valid_from) AND (is_current OR day < valid_to OR day IS NULL)"
    return (
        versions.join(
            sales, expr(f"natural_key = sold_key AND {in_valid_range}"), "left"
        )
        .groupBy(*versions.columns)
        .agg(
            coalesce(F.sum("items"), lit(0)).alias("item_rows"),
            coalesce_zero("sum(revenue)").alias("revenue"),
        )
        .select(lit(dimension.name).alias("table_name"), "*")
    )
