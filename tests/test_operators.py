"""Test the generic operators against brute-force results, using synthetic data across many partitions."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array

from martwright.operators.acceptance import (
    get_accepted_raw_rows,
    validate_keys,
    get_rejected_rows,
)
from martwright.operators.changes import apply_changes, compute_changes
from martwright.operators.clustering import Centroid, k_means
from martwright.operators.graph import to_bidirectional_edges, connected_components
from martwright.operators.ordering import (
    collapse_runs,
    assign_range_blocks,
    add_running_totals,
)
from martwright.operators.pairs import find_frequent_pairs
from martwright.schemas import ITEMS
from martwright.sources.scratch import materialize
from tests.support import sort_rows, item, collect_tuples


def test_every_row_is_accepted_or_rejected_for_one_reason(spark):
    rows = [
        *[item("copied")] * 3,
        item("blank", product=""),
        item("blank", product=None),
        item("padded", "1"),
        *[item("padded", "01")] * 2,
        item("shifted", product="x", seller=None),
        item("shifted", product=None, seller="x"),
        item("spoilt"),
        item("spoilt", price="1,00"),
        item("orphan"),
        item(""),
    ]
    staged_df = spark.createDataFrame(rows, ITEMS.schema)
    validated_df = validate_keys(staged_df, ITEMS)
    orders_df = staged_df.select("order_id").distinct().filter("order_id != 'orphan'")

    accepted_df = get_accepted_raw_rows(validated_df, ITEMS).select("order_id")
    assert sorted(collect_tuples(accepted_df)) == [
        ("blank",),
        ("copied",),
        ("orphan",),
        ("spoilt",),
    ]
    rejected_df = (
        get_rejected_rows(staged_df, validated_df, ITEMS, orders_df)
        .groupBy("order_id", "outcome")
        .sum("row_count")
    )
    assert sort_rows(collect_tuples(rejected_df)) == [
        (None, "unusable", 1),
        ("blank", "copy", 1),
        ("copied", "copy", 2),
        ("orphan", "no_order", 1),
        ("padded", "conflict", 2),
        ("padded", "copy", 1),
        ("shifted", "conflict", 2),
        ("spoilt", "unusable", 1),
    ]


def test_applying_computed_changes_reproduces_target_table(spark):
    old_df = spark.createDataFrame(
        [(1, "same"), (2, "old"), (3, "gone"), (4, None), (5, None)],
        "id int, text string",
    )
    new_df = spark.createDataFrame(
        [(1, "same"), (2, None), (4, None), (6, None)], "id int, text string"
    )
    changes_df = compute_changes(old_df, new_df, ["id"])
    flags_df = changes_df.select("id", "is_deleted", "is_inserted")
    assert sorted(collect_tuples(flags_df)) == [
        (2, False, False),
        (3, True, False),
        (5, True, False),
        (6, False, True),
    ]
    assert sorted(
        collect_tuples(apply_changes(old_df, changes_df, ["id"]))
    ) == collect_tuples(new_df)


def test_running_totals_carry_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabcd"), number, rng.randint(-5, 20)) for number in range(500)
    ]
    df = spark.createDataFrame(rows, "series string, number int, amount int")
    assert (
        assign_range_blocks(df, ["series", "number"])
        .filter("series = 'a'")
        .select("block")
        .distinct()
        .count()
        > 2
    )

    result_df = add_running_totals(
        df,
        [desc("number")],
        {"rank": lit(1), "so_far": col("amount")},
        within=["series"],
    )
    expected = []
    for _, group_rows in groupby(sorted(rows, reverse=True), key=lambda row: row[0]):
        group_rows = list(group_rows)
        running_totals = accumulate(amount for _, _, amount in group_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(group_rows, running_totals), 1)
        ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize("change_rate", [0.004, 0.1, 1.0])
def test_runs_are_merged_across_blocks(spark, as_if_large, change_rate):
    rng = random.Random(2)
    rows, value = [], None
    for number in range(900):
        value = rng.choice(["a", "b", None]) if rng.random() < change_rate else value
        rows.append(
            (rng.choice(["hot"] * 30 + list("abcxyz")), number // 3, number, value)
        )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "id string, at int, number int, value string"
    )

    expected = []
    for key, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[3])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][3], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    assert (
        sorted(collect_tuples(collapse_runs(df, "id", ["at", "number"], "value")))
        == expected
    )


def collect_frequent_pairs(spark, baskets):
    rows = [
        (f"b{basket_id}", f"i{item_id:06d}")
        for basket_id, basket in enumerate(baskets)
        for item_id in basket
    ]
    return sorted(
        collect_tuples(
            find_frequent_pairs(
                materialize(spark.createDataFrame(rows, "basket string, item string"))
            )
        )
    )


def test_frequent_pairs_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 2, 3, 5, 12])) for _ in range(150)
    ]
    baskets += [rng.sample(range(9000), size) for size in (1200, 1200, 700)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_frequent_pairs(spark, baskets) == sorted(
        (f"i{a:06d}", f"i{b:06d}", n) for (a, b), n in counts.items() if n > 1
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    baskets = [range(50_000), [1, 2], [2, 3], [2, 3], [3, 70_000]]
    assert collect_frequent_pairs(spark, baskets) == [
        ("i000001", "i000002", 2),
        ("i000002", "i000003", 3),
    ]


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    groups = [list(range(200)), list(range(200, 300)), [300, 301], [302, 303]]
    pairs = [
        *zip(groups[0], groups[0][1:]),
        *((250, leaf) for leaf in groups[1] if leaf != 250),
        *groups[2:],
    ]
    edges_df = materialize(
        to_bidirectional_edges(spark.createDataFrame(pairs, "a int, b int"), "a", "b")
    )
    result_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in result_df.collect()) == groups


def test_k_means_assigns_ties_to_first_centroid_and_keeps_empty_cluster_centroid(spark):
    points_df = spark.createDataFrame(
        [(0, 0, 3), (2, 0, 1), (4, 0, 1)], "x int, y int, weight int"
    )
    centroids = k_means(
        points_df,
        [Centroid(0.0, 0.0), Centroid(4.0, 0.0), Centroid(9.0, 9.0)],
        iterations=1,
    )
    assert centroids == [
        Centroid(0.5, 0.0, 2, 4),
        Centroid(4.0, 0.0, 1, 1),
        Centroid(9.0, 9.0, 0, 0),
    ]
