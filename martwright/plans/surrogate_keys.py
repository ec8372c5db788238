"""Integer surrogate keys for customers, products and sellers, a quarter of the size of their natural keys."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.joins import lookup
from martwright.operators.ordering import add_running_totals
from martwright.operators.summaries import union_by_name
from martwright.plans.quarantine import with_validated_inputs
from martwright.schemas import FACT_ITEMS, FACT_KEYS, FACT_PAYMENTS, FACTS, Table
from martwright.session import run_concurrently
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableStore, open_target

USAGE_COUNT_COLUMNS = {FACT_ITEMS: "item_rows", FACT_PAYMENTS: "payment_rows"}


@scratch_scope()
def assign_surrogate_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write ``keyed_`` copies of three dimensions and both fact tables, and return fact row counts per key.

    In the keyed fact tables, a null or unmatched natural key becomes a null surrogate key. Mappings are stored in
    append-only ``keys_`` tables, so keys are stable across runs, even if a natural key is deleted and later re-added.
    """
    warehouse = with_validated_inputs(
        spark, open_warehouse(spark, source), (*FACT_KEYS, *FACTS)
    )
    store = open_target(spark, target, "surrogate-keys")
    run_concurrently(
        spark,
        [
            partial(_write_keyed_dimension, warehouse, store, table)
            for table in FACT_KEYS
        ],
    )
    run_concurrently(
        spark, [partial(_write_keyed_fact, warehouse, store, fact) for fact in FACTS]
    )
    store.publish()
    return union_by_name(_count_key_usage(store, table) for table in FACT_KEYS)


def _keyed_table_name(table: Table) -> str:
    return f"keyed_{table.name}"


@scratch_scope()
def _write_keyed_dimension(
    warehouse: Warehouse, store: TableStore, table: Table
) -> None:
    natural_key = table.key[0]
    mapping_table = f"keys_{table.name}"
    new_ids = warehouse.dimension(table).toDF(natural_key)
    max_key = 0
    if store.holds(mapping_table):
        new_ids = new_ids.join(store.read(mapping_table), natural_key, "left_anti")
        max_key = store.read(mapping_table).agg(F.max("surrogate_key")).first()[0] or 0
    numbered_ids = add_running_totals(new_ids, [natural_key], {"number": lit(1)})
    store.append(
        mapping_table,
        numbered_ids.select(
            natural_key, (col("number") + max_key).alias("surrogate_key")
        ),
    )
    store.write(
        _keyed_table_name(table),
        store.read(mapping_table).join(warehouse[table], natural_key),
    )


def _write_keyed_fact(warehouse: Warehouse, store: TableStore, fact: Table) -> None:
    fact_df, types = warehouse[fact], dict(fact.types)
    for table, key in FACT_KEYS.items():
        if key in types:
            key_mapping = store.read(_keyed_table_name(table)).selectExpr(
                f"{table.key[0]} AS {key}", "surrogate_key"
            )
            fact_df = (
                lookup(fact_df, key_mapping, key, "left")
                .drop(key)
                .withColumnRenamed("surrogate_key", key)
            )
            types[key] = "bigint"
    store.write_table(replace(fact, name=_keyed_table_name(fact), types=types), fact_df)


def _count_key_usage(store: TableStore, table: Table) -> DataFrame:
    key = FACT_KEYS[table]
    usage = store.read(_keyed_table_name(table))
    for fact, count_column in USAGE_COUNT_COLUMNS.items():
        if key in fact.types:
            key_counts = (
                store.read(_keyed_table_name(fact))
                .groupBy(col(key).alias("surrogate_key"))
                .agg(count("*").alias(count_column))
            )
            usage = usage.join(key_counts, "surrogate_key", "left")
        else:
            usage = usage.withColumn(count_column, lit(None))
    return usage.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS natural_key",
        "surrogate_key",
        *(
            f"coalesce({count_column}, 0L) AS {count_column}"
            for count_column in USAGE_COUNT_COLUMNS.values()
        ),
    )
