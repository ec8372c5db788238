"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from martwright.session import (
    SKEW_JOIN_SETTINGS,
    default_settings,
    get_shuffle_partitions,
)
from martwright.sources.scratch import materialize, scratch_scope

# Assumes rows of a few numeric columns, which total tens of megabytes at this limit.
MAX_BROADCAST_ROWS = 1_000_000
BLOCKS_PER_PARTITION = 8
# Each Arrow batch sent to Python is held in several off-heap copies, and can be up to 64 MB by default.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def select_id_and_text(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width rows and add a broadcast hint if it is small.

    A broadcast join avoids shuffling the texts. Larger tables fall back to a shuffle join.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` in the shared folder and clean up its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(), default_settings(
        spark, SKEW_JOIN_SETTINGS | SMALL_BATCH_CONF
    ):
        return outer_context.run(materialize, compute())


def exclude_ids(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is in the single-column table ``ids``, preserving all columns."""
    excluded_ids = broadcast_if_small(materialize(ids))
    return docs.join(excluded_ids, docs[id_column] == excluded_ids[0], "left_anti")


def random_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, *key_cols: str
) -> DataFrame:
    """Return a seeded sample of at most ``max_rows`` rows. Rows are prefiltered to keep the final sort small."""
    random_value = random_fraction(seed, *key_cols)
    return (
        df.filter(random_value * df.count() < 2 * max_rows + 100)
        .orderBy(random_value, *key_cols)
        .limit(max_rows)
    )


def rank_by_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    group_share: Column | float = 1,
) -> DataFrame:
    """Replace ``fraction`` with the row's zero-based ``rank`` in its group, and add the group size as ``peers``.

    The fractions are uniform over [0, 1], so splitting that range into equal blocks splits every group evenly,
    however large, without sampling. Each block is sorted independently, and cumulative block counts provide the
    rank offsets. ``group_cols`` must not contain nulls, and ``df`` is evaluated twice. If each group's share of
    the rows is known, pass it as ``group_share`` to avoid splitting small groups as finely as large ones.
    """
    num_blocks = ceil(
        lit(group_share)
        * BLOCKS_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    df = df.withColumn("block", floor(col("fraction") * num_blocks))
    block_keys = [*group_cols, "block"]
    group_window = Window.partitionBy(*group_cols)
    block_counts = df.groupBy(*block_keys).count()
    block_offsets = block_counts.select(
        *block_keys,
        (F.sum("count").over(group_window.orderBy("block")) - col("count")).alias(
            "rank"
        ),
        F.sum("count").over(group_window).alias("peers"),
    )
    rank_in_block = (
        row_number().over(
            Window.partitionBy(*block_keys).orderBy("fraction", *tiebreak_cols)
        )
        - 1
    )
    return (
        df.join(block_offsets, block_keys)
        .withColumn("rank", col("rank") + rank_in_block)
        .drop("block", "fraction")
    )
