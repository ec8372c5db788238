"""Integrity checks that a newly written table must pass before it is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from martwright.audits.lifecycle import summarise_calendar
from martwright.errors import IntegrityError
from martwright.functions.dates import date_from_key
from martwright.functions.money import coalesce_zero
from martwright.model.calendar import with_calendar_days
from martwright.operators.acceptance import is_valid_row, cast_columns
from martwright.operators.summaries import combine_summaries, union_by_name
from martwright.schemas import TOTAL, Table


def rule_breaches(
    table: Table,
    rows: DataFrame,
    calendar: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Count constraint violations: duplicate keys, null required values and date keys missing from ``calendar``.

    With ``hashed``, keys are compared by hash to reduce shuffle size. No violation is missed, but a hash collision
    may be reported as a duplicate key.
    """
    violation_conditions = {
        "missing_value": " OR ".join(
            f"{column} IS NULL" for column in (*table.key, *table.required)
        ),
        "unmapped_date_key": " OR ".join(
            f"{key} IS NOT NULL AND {key}_day IS NULL" for key in table.date_keys
        ),
    }
    aggs = (
        F.expr(f"count_if({condition or False}) AS {rule}")
        for rule, condition in violation_conditions.items()
    )
    counts = (
        with_calendar_days(rows, table.date_keys, calendar)
        .groupBy(*([xxhash64(*table.key)] if hashed else table.key))
        .agg(count("*").alias("rows"), *aggs)
        .selectExpr(
            "count_if(rows > 1) AS repeated_key",
            *(f"sum({rule}) AS {rule}" for rule in violation_conditions),
        )
    )
    violations = counts.unpivot(
        lit(table.name).alias("table_name"), counts.columns, "rule", "violations"
    )
    return violations.filter("violations > 0")


def reconcile_table(
    table: Table, staged_df: DataFrame, quarantined_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return a table's row count and amount totals for its staged, quarantined and stored data.

    Many geolocation rows are aggregated into one stored row, so that table is reconciled on distinct zip prefixes.
    """
    export = table.export
    if not export.key:
        prefixes = staged_df.filter(is_valid_row(export)).select(*table.key).distinct()
        return _aggregate_measures(
            table, {"zip_prefixes": "1"}, staged=prefixes, stored=stored_df
        )
    measures = {"rows": "1", **{amount: amount for amount in export.amounts}}
    staged_df = cast_columns(staged_df, export)
    quarantined_df = cast_columns(quarantined_df, export)
    return _aggregate_measures(
        table, measures, staged=staged_df, set_aside=quarantined_df, stored=stored_df
    )


def reconcile_calendar(
    table: Table, bounds: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Compare the staged orders' date span with the calendar's day count, reported as 0 if their bounds differ."""
    bounds_match = "min_date <=> first_day AND max_date <=> last_day"
    dates = bounds.select(
        date_from_key("first_key").alias("first_day"),
        date_from_key("last_key").alias("last_day"),
    )
    return combine_summaries(dates, summarise_calendar(stored_df)).select(
        lit(table.name).alias("table_name"),
        lit("days").alias("measure"),
        coalesce_zero("datediff(last_day, first_day) + 1").alias("staged"),
        lit(0).cast(TOTAL).alias("set_aside"),
        coalesce_zero(f"if({bounds_match}, total_records, NULL)").alias("stored"),
    )


def find_mismatches(reconciliation: DataFrame) -> DataFrame:
    """Return reconciliation rows where the staged total differs from the quarantined plus stored totals."""
    return reconciliation.filter("staged != set_aside + stored")


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise ``IntegrityError`` on any violation. Collecting is safe: there is at most one row per rule or measure."""
    violations = [row.asDict() for row in violations_df.collect()]
    if violations:
        raise IntegrityError(f"Stored tables failed their checks: {violations}")


def _aggregate_measures(
    table: Table, measures: dict[str, str], **dfs_by_side: DataFrame
) -> DataFrame:
    def sum_measures(side: str, rows: DataFrame) -> DataFrame:
        weight = "row_count" if "row_count" in rows.columns else "1"
        sums = rows.agg(
            *(
                coalesce_zero(f"sum({expr} * {weight})").alias(name)
                for name, expr in measures.items()
            )
        )
        return sums.unpivot(lit(side).alias("side"), list(measures), "measure", "value")

    return (
        union_by_name(sum_measures(side, df) for side, df in dfs_by_side.items())
        .groupBy(lit(table.name).alias("table_name"), "measure")
        .agg(
            *(
                coalesce_zero(f"sum(value) FILTER (WHERE side = '{side}')").alias(side)
                for side in ("staged", "set_aside", "stored")
            )
        )
    )
