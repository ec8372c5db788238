"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, coalesce, col, greatest, lit

from martwright.operators.sieve import bloom_filter_matches
from martwright.sources.scratch import materialize

MAX_PUSHED_KEYS = 1000


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, letting AQE choose the join strategy.

    No join hint is used: Spark broadcasts the table if it is small enough and otherwise splits skewed
    partitions. AQE can only measure and split a side that comes directly from a shuffle, which is not
    the case for a table just aggregated on the join key. Wrapping the key in an identity expression
    forces a shuffle after the aggregation, so both strategies remain available.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    return rows.join(
        table.withColumns({name: greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a set of distinct ``keys`` that is expected to be small.

    The keys are materialized first so that Spark knows their size and can broadcast them without shuffling
    ``rows``. If they are too large to broadcast, only rows that pass a Bloom filter are shuffled.
    """
    keys = materialize(keys)
    return bloom_filter_matches(rows, keys).join(keys, keys.columns, "left_semi")


def push_down_key_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Push the single-column ``keys`` down to the scan of ``df`` as an IN predicate ahead of a join.

    Parquet can then skip data using its statistics and Bloom filters. If there are more than
    ``MAX_PUSHED_KEYS`` distinct keys, ``df`` is returned unfiltered.
    """
    # An approximate count rules out very large key sets without shuffling the keys.
    if (
        keys.agg(approx_count_distinct(keys.columns[0])).first()[0]
        > 2 * MAX_PUSHED_KEYS
    ):
        return df
    key_values = [
        value for (value,) in keys.distinct().limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    return (
        df.filter(col(keys.columns[0]).isin(key_values))
        if len(key_values) <= MAX_PUSHED_KEYS
        else df
    )


def lookup_with_fallback(
    rows: DataFrame, table: DataFrame, key: str, value_col: str, default: str
) -> DataFrame:
    """Add ``value_col`` from the lookup table, falling back to the key itself and then to ``default``."""
    joined = lookup(rows, table.select(key, value_col), key, "left")
    return joined.withColumn(value_col, coalesce(value_col, key, lit(default)))
