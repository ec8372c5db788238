import hashlib
from collections import Counter, defaultdict

import pytest

from martwright.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import corpus, random_text
from tests.support import sort_rows, collect_tuples

LONG_TEXT = random_text(0, 200_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "a b"),
    (5, "ab "),
    (6, "a\xa0b"),
    (7, "A b"),
    (8, "😀 😀"),
]
EDGE_CASE_DOCS += [
    (9, "😀😀"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " "),
    (12, LONG_TEXT + "."),
]
EDGE_CASE_DOCS += [(None, "a\nb"), (None, "alone"), *[(13, "twice")] * 2]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            doc_id,
            min(group)[2],
            len(group),
            doc_id == min(group)[2],
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for *_, doc_id in group
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_duplicate_groups_match_brute_force(spark, rows):
    assert sort_rows(
        collect_tuples(find_exact_duplicates(corpus(spark, rows)))
    ) == reference_exact_dedup(rows)


def test_splits_overflowing_buckets_and_chains_hash_collisions(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("martwright.llm.frames.MAX_BROADCAST_ROWS", 0)
    rows = [(n, "hot copy" if n % 3 == 0 else f"text {n % 400}") for n in range(900)]
    actual = find_exact_duplicates(
        corpus(spark, rows), str(tmp_path / "index"), bucket_capacity=10, key_bits=9
    )
    assert sort_rows(collect_tuples(actual)) == reference_exact_dedup(rows)

    index = HashIndex.open(spark, str(tmp_path / "index"))
    directory = index.directory.collect()
    entries = index.entries.collect()
    depths = {slot.bucket: slot.local_depth for slot in directory}
    assert len(set(depths.values())) > 1 and max(depths.values()) == index.global_depth
    assert Counter(slot.bucket for slot in directory) == {
        b: 2 ** (index.global_depth - d) for b, d in depths.items()
    }
    keys = {entry.key for entry in entries}
    for bucket, depth in depths.items():
        bucket_size, parent_size = (
            sum(key >> bits == bucket >> bits for key in keys)
            for bits in (9 - depth, 10 - depth)
        )
        assert bucket_size <= 10 < parent_size
    assert (
        len({(entry.key, entry.chain) for entry in entries}) == len(entries) > len(keys)
    )

    new_docs = corpus(
        spark, [(1000, "hotcopy"), *((n, f"unseen {n}") for n in range(1001, 1040))]
    )
    assert sorted(collect_tuples(index.find(new_docs))) == [
        (1000, 0),
        *((n, None) for n in range(1001, 1040)),
    ]


def test_incremental_update_splits_buckets_and_matches_full_rebuild(spark, tmp_path):
    def build_index(name, rows):
        find_exact_duplicates(
            corpus(spark, rows),
            str(tmp_path / name),
            ignored="[- ]",
            bucket_capacity=10,
            key_bits=9,
        )
        return HashIndex.open(spark, str(tmp_path / name))

    def collect_index(index):
        return sorted(collect_tuples(index.directory)), sort_rows(
            collect_tuples(index.entries.drop("chain", "content"))
        )

    initial_rows = [(n, f"text {n % 40}") for n in range(50)] + [(None, "nameless")]
    new_rows = [(100 + n, f"text-{n % 200}") for n in range(250)] + [
        (900, None),
        (901, ""),
        *[(902, "twice")] * 2,
    ]
    initial_index = build_index("first", initial_rows)
    initial_index.extended(corpus(spark, new_rows), str(tmp_path / "second"))
    extended_index = HashIndex.open(spark, str(tmp_path / "second"))
    assert (
        extended_index.global_depth > initial_index.global_depth
        and initial_index.entries.count() == 41
    )
    assert collect_index(extended_index) == collect_index(
        build_index("whole", initial_rows + new_rows)
    )

    longer_duplicates = corpus(spark, [(-1, "t e x t 3"), (-2, "name-less")])
    assert sorted(
        collect_tuples(
            extended_index.extended(longer_duplicates, str(tmp_path / "third")).find(
                longer_duplicates
            )
        )
    ) == [(-2, None), (-1, 3)]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = corpus(spark, EDGE_CASE_DOCS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        row
        for row in collect_tuples(docs)
        if row[0] in (3, 4, 6, 7, 8, 11, 12, 13) or row[1] == "alone"
    }
    assert sort_rows(collect_tuples(deduplicated)) == sort_rows(expected)
