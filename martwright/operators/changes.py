"""Compute and apply change sets: upserts by key, and deletes flagged with ``is_deleted``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from martwright.operators.sieve import bloom_filter_misses, bloom_filter_matches

IS_DELETED = "is_deleted"
IS_INSERTED = "is_inserted"


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate instead of a window, so it reduces hot keys before the shuffle and supports streaming.
    """
    value_columns = [column for column in df.columns if column not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    )
    return latest.selectExpr(*key_columns, "latest.*")


def semi_join_keys(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys``, using null-safe equality."""
    return _join_keys(df, keys, key_columns, "left_semi")


def anti_join_keys(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``keys``, using null-safe equality. Most skip the join via a Bloom filter."""
    return bloom_filter_misses(df, keys.select(*key_columns)).unionByName(
        _join_keys(df, keys, key_columns, "left_anti")
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to ``df``. ``changes`` must have at most one row per key."""
    unchanged = anti_join_keys(df, changes, key_columns)
    return unchanged.unionByName(
        changes.filter(~col(IS_DELETED)).selectExpr(*df.columns)
    )


def compute_changes(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compute the change set that turns ``before`` into ``after``, flagging new keys with ``is_inserted``."""
    values = struct(*(column for column in after.columns if column not in key_columns))
    joined = before.select(*key_columns, values.alias("old")).join(
        after.select(*key_columns, values.alias("new")), list(key_columns), "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        *key_columns,
        "new.*",
        f"new IS NULL AS {IS_DELETED}",
        f"old IS NULL AS {IS_INSERTED}",
    )


def _join_keys(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    aliased_keys = keys.selectExpr(
        *(f"{column} AS wanted_{column}" for column in key_columns)
    )
    candidates = bloom_filter_matches(df, keys.select(*key_columns))
    return candidates.join(
        aliased_keys,
        expr(" AND ".join(f"{column} <=> wanted_{column}" for column in key_columns)),
        how,
    )
