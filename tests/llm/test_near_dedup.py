import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.minhash import SimilarityConfig
from martwright.llm.near_dedup import find_near_duplicates
from tests.llm.support import corpus, replace_random_words, random_text
from tests.support import sort_rows, collect_tuples


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_near_dedup(rows, threshold_percent):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def test_large_groups_match_brute_force_when_split_into_many_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("martwright.llm.frames.MAX_BROADCAST_ROWS", 0)
    original = random_text(1, 150)
    excluded_original = random_text(2, 150)
    footer = random_text(3, 80)
    texts = [original, *(replace_random_words(original, n, n % 5) for n in range(90))]
    texts += [replace_random_words(excluded_original, n, 1 + n % 2) for n in range(50)]
    texts += [f"{random_text(100 + n, 3 + n % 9)} {footer}" for n in range(40)]
    texts.append(random_text(4, 150))
    for step in range(25):
        texts.append(replace_random_words(texts[-1], step, 2))
    rows = [(n * 37 % 211 - 50, text) for n, text in enumerate(texts)]
    actual = find_near_duplicates(
        corpus(spark, rows), SimilarityConfig(85), block_shingles=6000
    )
    expected = reference_near_dedup(rows, 85)
    assert sorted(collect_tuples(actual)) == sorted(expected)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 120


def test_handles_edge_cases_and_threshold_boundary(spark):
    distinct_words = [f"w{n}" for n in range(125)]
    long_text = random_text(5, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB"),
        (6, "É b"),
        (7, "é b"),
        (8, "a\xa0b"),
    ]
    rows += [
        (9, "x " * 5),
        (10, "x " * 900),
        (11, "x " * 4),
        (12, long_text),
        *[(13, replace_random_words(long_text, 1, 50))] * 2,
    ]
    rows += [
        (14, long_text[: len(long_text) // 2]),
        (15, " ".join(distinct_words[:104])),
        (16, " ".join(distinct_words[:84])),
    ]
    rows += [(17, " ".join(distinct_words[21:104]))]
    actual = collect_tuples(find_near_duplicates(corpus(spark, [*rows, (None, "a b")])))
    assert sort_rows(actual) == sort_rows(
        [*reference_near_dedup(rows, 80), (None, 1, None, True)]
    )
    assert {row[0] for row in actual if not row[3]} == {5, 10, 13, 16}


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0


def test_minhash_collision_distribution_matches_threshold_assumptions():
    config = SimilarityConfig(85)
    word_lists = [[f"w{pair}-{n}" for n in range(104)] for pair in range(2000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 89)]
    sketches = config.sketch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    signatures = np.array(sketches["signature"].to_pylist())
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert matches.std() == pytest.approx((128 * 0.85 * 0.15) ** 0.5, abs=0.3)
    assert matches.min() >= config.min_matches


def test_rejects_signature_too_short_for_threshold():
    with pytest.raises(ValueError, match="too few coordinates"):
        SimilarityConfig(percent=50, coordinates=8)
