"""Count violations of database-style constraints (primary key, foreign key and column) across whole tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, inline, length, lit, struct

from martwright.functions.parsing import is_non_empty, is_parseable
from martwright.model.calendar import with_calendar_days
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.summaries import union_by_name
from martwright.schemas import (
    DIM_DATE,
    EXPORTS,
    FACT_KEYS,
    FACTS,
    KEYED_EXPORTS,
    LATITUDE,
    LONGITUDE,
    TEXT,
    Export,
    Field,
    Table,
)


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys, keys with conflicting rows, and surplus rows among each keyed export's valid rows."""
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        warehouse.verdicts(export).selectExpr(
            f"'{export.name}' AS table_name",
            f"'{','.join(export.key)}' AS key_columns",
            "count_if(row_count > 1) AS violations",
            "count_if(in_conflict) AS conflicting_keys",
            "coalesce(sum(row_count - 1), 0) AS surplus_rows",
        )
        for export in KEYED_EXPORTS
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows with no matching dimension row, per foreign key.

    Only foreign keys to the date dimension are ``declared``, meaning that violations fail the build. A sale is
    kept even when its customer, product or seller is unknown.
    """
    warehouse = open_warehouse(spark, source)
    return union_by_name(_count_orphaned_keys(warehouse, fact) for fact in FACTS)


def column_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count ``missing``, ``unreadable`` and ``too_long`` staged values per column, scanning each table once."""
    staging = open_warehouse(spark, source).staging
    return union_by_name(
        _count_column_violations(staging[export], export) for export in EXPORTS
    ).filter("violations > 0")


def _count_orphaned_keys(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Check all foreign keys in one pass. Rows are pre-aggregated by key, so a hot key does not skew the join."""
    dimensions = {key: table for table, key in FACT_KEYS.items() if key in fact.types}
    key_exprs = {
        key: f"if({key}_day IS NULL, string({key}), NULL)" for key in fact.date_keys
    }
    key_exprs |= {key: key for key in dimensions}
    stack_args = ", ".join(f"'{column}', {expr}" for column, expr in key_exprs.items())
    key_counts = (
        with_calendar_days(warehouse[fact], fact.date_keys, warehouse[DIM_DATE])
        .selectExpr(f"stack({len(key_exprs)}, {stack_args}) AS (link, key)")
        .filter("key IS NOT NULL")
        .groupBy("link", "key")
        .count()
    )
    dimension_keys = union_by_name(
        warehouse.dimension(table).selectExpr(
            f"'{key}' AS link", f"{key} AS key", "true AS known"
        )
        for key, table in dimensions.items()
    )
    result_structs = (f"""struct(
            '{fact.name}' AS table_name,
            '{column}' AS column_name,
            {column in fact.date_keys} AS declared,
            coalesce(sum(count) FILTER (WHERE link = '{column}' AND known IS NULL), 0) AS violations
        )""" for column in key_exprs)
    return key_counts.join(dimension_keys, ["link", "key"], "left").selectExpr(
        f"inline(array({', '.join(result_structs)}))"
    )


def _count_column_violations(staged: DataFrame, export: Export) -> DataFrame:
    counts = [
        struct(lit(export.name), lit(field.name), lit(rule), count_if(is_violation))
        for field in export.fields
        for rule, is_violation in _build_column_rules(export, field).items()
    ]
    return staged.select(inline(array(*counts))).toDF(
        "table_name", "column_name", "rule", "violations"
    )


def _build_column_rules(export: Export, field: Field) -> dict[str, Column]:
    rules = {}
    if field.name in (*export.key, *export.required) or field.type in (
        LATITUDE,
        LONGITUDE,
    ):
        rules["missing"] = ~is_non_empty(field.name)
    if field.type != TEXT:
        rules["unreadable"] = is_non_empty(field.name) & ~is_parseable(
            field.name, field.type
        )
    if field.max_length is not None:
        rules["too_long"] = length(field.name) > field.max_length
    return rules
