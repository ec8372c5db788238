import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_clashing_columns
from tests.support import get_final_plan, sort_rows, collect_tuples

SOURCE_EXPR = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE 'source ' || id % 7 END AS source"


@pytest.fixture(scope="module")
def rows(spark):
    return with_clashing_columns(
        spark.range(3001, numPartitions=4).selectExpr(
            "id AS doc_id", SOURCE_EXPR, "7 AS shard"
        )
    )


def test_shards_and_their_prefixes_preserve_source_proportions(rows, as_if_large):
    sharded_df = assign_shards(rows, 12)
    ordered_rows = sorted(
        collect_tuples(sharded_df.select("shard", "slot", "doc_id", "source"))
    )
    shard_sizes = Counter(row[0] for row in ordered_rows)
    source_counts = Counter(row[3] for row in ordered_rows)
    assert sorted(row[2] for row in ordered_rows) == list(range(3001))
    assert [row[:2] for row in ordered_rows] == [
        (shard, slot) for shard in range(12) for slot in range(shard_sizes[shard])
    ]
    assert set(shard_sizes.values()) == {250, 251}
    for prefix in (
        [row for row in ordered_rows if row[0] == shard][:length]
        for shard in shard_sizes
        for length in (60, 251)
    ):
        prefix_counts = Counter(row[3] for row in prefix)
        assert all(
            abs(prefix_counts[source] - total * len(prefix) / 3001) < 2.5
            for source, total in source_counts.items()
        )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(sharded_df)
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(rows):
    def collect_assignments(df, seed):
        return set(
            collect_tuples(
                assign_shards(df, 12, seed=seed).select("doc_id", "shard", "slot")
            )
        )

    baseline = collect_assignments(rows, 0)
    assert collect_assignments(rows.repartition(7), 0) == baseline
    assert len(collect_assignments(rows, 1) & baseline) < 30


def test_all_edge_case_rows_are_assigned_a_shard(spark):
    edge_case_rows = [
        (None, None, None),
        (None, None, ""),
        (1, "a", "x" * 1_000_000),
        (2, "", "y"),
        (2, "", "y"),
    ]
    df = spark.createDataFrame(
        edge_case_rows, "doc_id long, source string, text string"
    )
    sharded_rows = collect_tuples(assign_shards(df, 8))
    assert sort_rows(row[:3] for row in sharded_rows) == sort_rows(edge_case_rows)
    assert len({row[3] for row in sharded_rows}) == 5 and {
        row[4] for row in sharded_rows
    } == {0}
    assert assign_shards(df.limit(0), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(df, 0)


def test_written_shards_read_back_in_slot_order(rows, tmp_path, as_if_large):
    write_shards(assign_shards(rows, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(1500))
