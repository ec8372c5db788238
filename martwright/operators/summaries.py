"""Helpers for combining small aggregate results."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def merge_bucket(num_buckets: int = 256) -> Column:
    """Return a grouping key that distributes the merging of per-task sketches across tasks.

    Without it, a single task would fetch a sketch from every input partition of the table.
    """
    return (spark_partition_id() % num_buckets).alias("merge_bucket")
