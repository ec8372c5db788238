"""Test that join prefiltering avoids shuffling rows that cannot match while keeping results exact."""

import pytest

from martwright import open_warehouse
from martwright.operators import sieve
from martwright.operators.acceptance import validate_keys, validate_keys_batch
from martwright.operators.changes import apply_changes, semi_join_keys, anti_join_keys
from martwright.schemas import ITEMS
from tests.support import (
    assert_frames_equal,
    sort_rows,
    item,
    shuffled,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_results_are_exact_regardless_of_filter_saturation(
    spark, messy, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(300).selectExpr("nullif(int(id), 0) AS id")
    keys_df = spark.range(0, 300, 6).selectExpr("nullif(id, 0) AS id")
    assert sort_rows(collect_tuples(semi_join_keys(df, keys_df, ["id"]))) == [
        (n or None,) for n in range(0, 300, 6)
    ]
    assert sort_rows(collect_tuples(anti_join_keys(df, keys_df, ["id"]))) == [
        (n,) for n in range(300) if n % 6
    ]
    staged_df = open_warehouse(spark, messy).staging[ITEMS]
    assert_frames_equal(
        validate_keys_batch(staged_df, ITEMS), validate_keys(staged_df, ITEMS).toArrow()
    )


def test_apply_changes_avoids_shuffling_base_table(spark, as_if_large):
    merged_df = apply_changes(
        spark.range(5000),
        spark.range(20).selectExpr("id", "true AS is_deleted"),
        ["id"],
    )
    assert shuffled(merged_df) < 100
    assert merged_df.count() == 4980


def test_validation_results_are_persisted_only_for_duplicate_keys(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stg_order_items=[item(f"o{n}") for n in range(500)] + [item("o1", "01")],
    )
    warehouse = open_warehouse(spark, source)
    warehouse.keep_verdicts(ITEMS)
    persisted_files = [
        path for path in warehouse.verdicts(ITEMS).inputFiles() if source not in path
    ]
    assert spark.read.parquet(*persisted_files).count() < 10
    assert warehouse.accepted(ITEMS).count() == 499
