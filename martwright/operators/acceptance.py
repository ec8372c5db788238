"""Validate and deduplicate staged rows before they are loaded into the model.

A row is *valid* if its key and required values can be parsed. Valid rows with identical raw values are
*duplicates* and count once. Rows that share a key but differ are a *conflict*; there is no way to tell which
is correct, so all of them are rejected. The rest are *accepted*, and their keys are unique.

A key's rows are identical exactly when their min equals their max. Both are partially aggregated before the
shuffle, so even a hot key produces only one row per input partition.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct, xxhash64

from martwright.functions.parsing import is_parseable, parse_as
from martwright.operators.joins import filter_by_keys
from martwright.operators.sieve import bloom_filter_misses, bloom_filter_matches
from martwright.operators.summaries import union_by_name
from martwright.schemas import TEXT, Export
from martwright.sources.scratch import materialize

LOADED = "loaded"
UNUSABLE = "unusable"
COPY = "copy"
CONFLICT = "conflict"
NO_ORDER = "no_order"


def is_valid_row(export: Export) -> Column:
    """Return a predicate that is true when a staged row's key and required columns are all parseable."""
    return reduce(
        and_,
        (
            is_parseable(column, export.types[column])
            for column in (*export.key, *export.required)
        ),
    )


def blanks_to_null(staged: DataFrame, export: Export) -> DataFrame:
    """Select the export's columns, replacing empty strings with null."""
    return staged.selectExpr(
        *(f"nullif({column}, '') AS {column}" for column in export.columns)
    )


def cast_columns(df: DataFrame, export: Export) -> DataFrame:
    """Parse the export's numeric and timestamp columns; malformed values become null."""
    typed_columns = {
        field.name: parse_as(field.name, field.type)
        for field in export.fields
        if field.type != TEXT
    }
    return df.withColumns(typed_columns) if typed_columns else df


def normalized_key_columns(export: Export) -> list[Column]:
    """Return the key columns normalized for comparison: ids as strings and sequence numbers as numeric values."""
    return [
        parse_as(column, export.types[column]).alias(column) for column in export.key
    ]


def validate_keys(staged: DataFrame, export: Export, *extra_aggs: Column) -> DataFrame:
    """Return one row per valid key with its raw values, ``row_count`` and ``in_conflict`` flag.

    Also supports streaming, where Spark's state store holds the min and max version of each key.
    """
    # Compare non-text key columns too, since rows with the same key can format a number differently: 01 and 1.
    compared_columns = [
        field.name
        for field in export.fields
        if field.name not in export.key or field.type != TEXT
    ]
    version_expr = "struct({})".format(
        ", ".join(f"nullif({column}, '') AS {column}" for column in compared_columns)
    )
    validation_results = (
        staged.filter(is_valid_row(export))
        .groupBy(*normalized_key_columns(export))
        .agg(
            expr(f"min({version_expr}) AS version"),
            expr(f"min({version_expr}) != max({version_expr}) AS in_conflict"),
            expr("count(*) AS row_count"),
            *extra_aggs,
        )
    )
    raw_columns = (
        f"version.{column}" if column in compared_columns else column
        for column in export.columns
    )
    return validation_results.selectExpr(
        *raw_columns, f"* EXCEPT (version, {', '.join(export.key)})"
    )


def validate_keys_batch(staged: DataFrame, export: Export) -> DataFrame:
    """Return the same rows as :func:`validate_keys` for a stored table, optimized for repeated reads.

    A row with a unique key hash cannot be a duplicate or a conflict, so it is read in place. Only the hashes are
    shuffled to identify these rows. The rest are validated eagerly on their raw values and the results materialized.
    """
    hashed = staged.withColumn("key_hash", xxhash64(*normalized_key_columns(export)))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    validated = materialize(
        validate_keys(bloom_filter_matches(hashed, duplicate_hashes), export)
    )
    unique_rows = blanks_to_null(
        bloom_filter_misses(hashed, duplicate_hashes).filter(is_valid_row(export)),
        export,
    )
    return unique_rows.selectExpr(
        "*", "false AS in_conflict", "1L AS row_count"
    ).unionByName(validated)


def get_accepted_raw_rows(validation_results: DataFrame, export: Export) -> DataFrame:
    """Return the accepted rows from the output of :func:`validate_keys`, as raw strings."""
    return validation_results.filter("NOT in_conflict").selectExpr(*export.columns)


def get_conflicting_rows(
    staged: DataFrame, validation_results: DataFrame, export: Export
) -> DataFrame:
    """Return the valid staged rows whose key is in conflict."""
    key = struct(*normalized_key_columns(export))
    keyed = blanks_to_null(staged.filter(is_valid_row(export)), export).withColumn(
        "key", key
    )
    return filter_by_keys(
        keyed, validation_results.filter("in_conflict").select(key.alias("key"))
    ).drop("key")


def get_orphaned_rows(
    validation_results: DataFrame, export: Export, order_ids: DataFrame
) -> DataFrame:
    """Return the accepted items or payments whose order is not in ``order_ids``."""
    accepted = get_accepted_raw_rows(validation_results, export)
    return filter_by_keys(
        accepted,
        accepted.select("order_id").distinct().join(order_ids, "order_id", "left_anti"),
    )


def get_rejected_rows(
    staged: DataFrame,
    validation_results: DataFrame | None,
    export: Export,
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the staged rows that are not loaded, with their raw values, ``outcome`` and ``row_count``.

    Duplicates are collapsed into one row with a count to keep the output small. If ``order_ids`` is given, accepted
    rows of any other order are also rejected. ``validation_results`` is None for an export without a key.
    """

    def count_identical_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*export.columns).agg(count("*").alias("row_count"))

    def label_outcomes(df: DataFrame, count_exprs: dict[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{outcome}', {count_expr}" for outcome, count_expr in count_exprs.items()
        )
        return df.selectExpr(
            *export.columns,
            f"stack({len(count_exprs)}, {stack_args}) AS (outcome, row_count)",
        )

    invalid = count_identical_rows(
        blanks_to_null(staged.filter(~is_valid_row(export)), export)
    )
    rejected = [label_outcomes(invalid, {UNUSABLE: "row_count"})]
    if validation_results is not None:
        conflicting = count_identical_rows(
            get_conflicting_rows(staged, validation_results, export)
        )
        rejected.append(
            label_outcomes(conflicting, {CONFLICT: "1L", COPY: "row_count - 1"})
        )
        rejected.append(
            label_outcomes(
                validation_results.filter("row_count > 1 AND NOT in_conflict"),
                {COPY: "row_count - 1"},
            )
        )
    if order_ids is not None:
        rejected.append(
            label_outcomes(
                get_orphaned_rows(validation_results, export, order_ids),
                {NO_ORDER: "1L"},
            )
        )
    return union_by_name(rejected).filter("row_count > 0")
