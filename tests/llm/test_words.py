from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.words import (
    extract_normalised_words,
    iter_slice_bounds,
    split_on_whitespace,
)


def decode_words(words):
    vocabulary = words.spellings.to_pylist()
    return [
        [vocabulary[code] for code in words.codes[start:end]]
        for start, end in pairwise(words.bounds)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aÉ😀\0")))
def test_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert decode_words(split_on_whitespace(sliced)) == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_normalised_words_ignore_case_and_punctuation_and_split_unspaced_scripts():
    texts = pa.array(["It's 4.0—ÉTÉ,\xa0ok!", "", "... ***", "見た目abc"])
    assert decode_words(extract_normalised_words(texts)) == [
        ["it", "s", "4", "0", "été", "ok"],
        [],
        [],
        ["見", "た", "目", "abc"],
    ]


def test_slice_bounds_cover_all_texts_without_splitting_them():
    assert list(
        iter_slice_bounds(pa.array(["a" * 25, "", "b" * 4, "c" * 4, "d" * 4]), 10)
    ) == [(0, 3), (3, 5)]
