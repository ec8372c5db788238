import random

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.decontamination import (
    find_best_match,
    build_contamination_report,
    decontaminate,
    find_matches,
)
from tests.llm.support import corpus, replace_random_words, random_text
from tests.support import sort_rows, collect_tuples


def reference_edit_distance(pattern, text):
    """Return the minimum substring edit distance and its earliest end position, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != text_symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


def test_matches_equal_brute_force_across_benchmark_blocks(spark):
    rng = random.Random(3)
    items = [rng.choices("abcdef", k=rng.randint(3, 24)) for _ in range(20)]
    texts = []
    for _ in range(120):
        passage = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(passage) + 1)
            passage[position : position + rng.randrange(2)] = rng.choices(
                "abcdefg", k=rng.randrange(2)
            )
        texts.append(
            [
                *rng.choices("abcdefg", k=rng.randrange(9)),
                *passage,
                *"g" * rng.randrange(3),
            ]
        )
    expected = [
        (doc_id, item_id, *best)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best := reference_edit_distance(item, text))[0] <= len(item) * 25 // 100
    ]
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    benchmark_items = benchmark(spark, enumerate(map(" ".join, items)))
    actual = find_matches(docs, benchmark_items, error_percent=25, block_bytes=300)
    assert (
        sorted(collect_tuples(actual.select("doc_id", "item_id", "edits", "end_word")))
        == expected
    )
    assert {row[2] for row in expected} >= {0, 1, 2, 3, 4}


def test_reports_and_removes_contamination_per_row_for_edge_cases(spark):
    item = random_text(1, 30)
    benchmark_items = benchmark(
        spark,
        [
            (7, item),
            (7, item),
            (5, item),
            (None, "an item without any id"),
            (8, None),
            (9, "?!"),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{random_text(2, 300_000)} {replace_random_words(item, 1, 6)}"),
        (4, replace_random_words(item, 1, 7)),
    ]
    rows += [(5, item.upper().replace(" ", ",\n"))] * 2
    rows += [(None, "An item without any ID."), (None, "clean"), (5, "too")]
    docs = corpus(spark, rows)
    clean_result = (False, 0, None, None)
    assert sort_rows(
        collect_tuples(build_contamination_report(docs, benchmark_items))
    ) == sort_rows(
        [(doc_id, *clean_result) for doc_id in (1, 2, 4, 5, None)]
        + [
            (3, True, 2, 5, 6),
            (5, True, 2, 5, 0),
            (5, True, 2, 5, 0),
            (None, True, 1, None, 0),
        ]
    )
    clean_docs = decontaminate(docs, benchmark_items)
    assert clean_docs.columns == docs.columns
    assert sort_rows(row[:2] for row in collect_tuples(clean_docs)) == sort_rows(
        [*rows[:2], rows[3], *rows[-2:]]
    )
    assert decontaminate(docs, benchmark_items.limit(0)).count() == len(rows)
    assert build_contamination_report(docs.limit(0), benchmark_items).count() == 0
