"""Running totals and run-length encoding for sequences too large for a single task.

A plain window sends an entire sequence to one task. These operators range-partition the rows into blocks of
similar size, apply windows within each block, and use per-block summaries to carry state across boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from martwright.sources.scratch import materialize


def assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as a non-decreasing ``block`` column.

    Spark picks range boundaries by sampling, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and expression in ``totals``.

    ``order_by`` must be unique. Sums restart for each group of the ``within`` columns, which must not be null.
    Summing a literal 1 gives the row number.
    """
    segment_keys = [*within, "block"]
    blocks = assign_range_blocks(df, [*within, *order_by])
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = blocks.groupBy(*segment_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        *segment_keys,
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
    )
    # Safe to broadcast: only the first group in a block can have an offset, so there is at most one row per block.
    offsets = broadcast(offsets.dropna(how="all", subset=list(totals)))

    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        name: coalesce(name, lit(0)) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return blocks.join(offsets, segment_keys, "left").withColumns(running).drop("block")


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Collapse each ``key``'s consecutive rows with the same ``value`` into one row, using null-safe equality.

    ``run`` is the 1-based run number within the key and ``length`` is the run's row count. ``start`` is the first
    ``order_by`` column of the run's first row, and ``next_start`` is the ``start`` of the next run.
    """
    segment_window = Window.partitionBy(key, "block")
    row_window = segment_window.orderBy(*order_by)
    run_window = segment_window.orderBy("position")
    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_runs = (
        assign_range_blocks(df, [key, *order_by])
        .select(
            key,
            "block",
            value,
            col(order_by[0]).alias("start"),
            row_number().over(row_window).alias("position"),
            lag(value).over(row_window).alias("previous"),
            count("*").over(unbounded_window).alias("segment_rows"),
            last(value).over(unbounded_window).alias("closing_value"),
        )
        .filter(f"position = 1 OR NOT {value} <=> previous")
        .withColumns(
            {
                "piece": row_number().over(run_window),
                "next_start": lead("start").over(run_window),
                "next_position": lead("position").over(run_window),
                "segment_pieces": count("*").over(segment_window),
            }
        )
    )
    return (
        partial_runs.join(
            _compute_segment_boundaries(partial_runs.filter("piece = 1"), key, value),
            [key, "block"],
        )
        .filter("piece > continued")
        .selectExpr(
            key,
            "runs_before + piece - continued AS run",
            value,
            "start",
            "coalesce(next_start, later_run.start) AS next_start",
            "coalesce(next_position, later_run.position - rows_before, key_rows + 1 - rows_before) - position"
            " AS length",
        )
    )


def _compute_segment_boundaries(
    first_partial_runs: DataFrame, key: str, value: str
) -> DataFrame:
    """Compute the offsets and boundary state needed to merge runs across segments (a key's rows in one block).

    ``continued`` is 1 if the segment's first partial run continues the last run of the previous segment.
    """
    block_window = Window.partitionBy(key).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continued = (row_number().over(block_window) > 1) & lag("closing_value").over(
        block_window
    ).eqNullSafe(col(value))
    first_new_run = expr("""CASE
            WHEN continued = 0 THEN struct(start, rows_before + position AS position)
            WHEN segment_pieces > 1 THEN struct(next_start AS start, rows_before + next_position AS position)
        END""")
    return first_partial_runs.withColumns(
        {
            "continued": is_continued.cast("int"),
            "rows_before": coalesce(
                F.sum("segment_rows").over(preceding_window), lit(0)
            ),
        }
    ).select(
        key,
        "block",
        "continued",
        "rows_before",
        coalesce(
            F.sum(expr("segment_pieces - continued")).over(preceding_window), lit(0)
        ).alias("runs_before"),
        last(first_new_run, ignorenulls=True).over(following_window).alias("later_run"),
        F.sum("segment_rows").over(Window.partitionBy(key)).alias("key_rows"),
    )
