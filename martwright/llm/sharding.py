"""Build shards that preserve the overall source mixture, using proportional stratified interleaving in Spark SQL.

The rows of each source are ordered by a seeded hash and spaced evenly over the interval from 0 to 1. Any
contiguous range of that ordering contains every source in proportion, so it can be split directly into shards. A
training run that reads only some shards, or stops partway through one, still sees the intended mixture.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from martwright.llm.frames import random_fraction, rank_by_fraction


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_column: str = "source",
    key_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it, replacing columns with those names.

    Shard sizes differ by at most one row, and some shards are empty if there are fewer rows than shards. The result
    depends on the seed and the values of ``stratum_column`` and ``key_column``, not on the input partitioning. Null
    is a valid stratum or key. Rows with the same stratum and key get separate slots in arbitrary order. Other
    columns are ignored, so duplicate texts get no special handling. No task sorts a whole stratum or a whole shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    randomised_df = df.drop(*{"shard", "slot"} - {stratum_column, key_column}).select(
        struct("*").alias("row"),
        struct(stratum_column).alias("stratum"),
        col(key_column).alias("key"),
        random_fraction(seed, key_column).alias("fraction"),
    )
    # Give each stratum its own random offset so that small strata do not all cluster at the midpoint.
    evenly_spaced_df = rank_by_fraction(randomised_df, ["stratum"], ["key"]).select(
        "row",
        "stratum",
        col("rank").alias("turn"),
        ((col("rank") + random_fraction(seed, "stratum")) / col("peers")).alias(
            "fraction"
        ),
    )
    return (
        rank_by_fraction(evenly_spaced_df, [], ["stratum", "turn"])
        .withColumn("shard", expr(f"int(rank * {num_shards} div peers)"))
        .selectExpr(
            "row.*",
            "shard",
            f"rank - (shard * peers + {num_shards - 1}) div {num_shards} AS slot",
        )
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write rows to ``shard=<n>`` Parquet partitions. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
