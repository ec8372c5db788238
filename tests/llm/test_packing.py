import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.packing import (
    assemble_sequences,
    pack_pieces,
    shortest_pack_first,
    tokenize_into_pieces,
)
from martwright.llm.tokens import build_shared_encoder
from tests.llm.support import corpus, random_text, with_clashing_columns
from tests.support import sort_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    fragments = [
        *" \n\t\r\x0b\x85\xa0\0'sÉß見😀7.-",
        "'ll",
        " the",
        "tion",
        "<|endoftext|>",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += [" " * 1_200_000 + "x", "ab" * 50_000]
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = build_shared_encoder(spark, tokenizer_path(name))(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_histogram_packing_matches_sequential_packing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 20
            else [length, *packs]
        )
    patterns = [
        pattern
        for pattern in shortest_pack_first(Counter(lengths), 20)
        for _ in range(pattern.sequences)
    ]
    assert sorted(pattern.used for pattern in patterns) == packs
    assert sorted(
        n for pattern in patterns for n, repeats in pattern.runs for _ in range(repeats)
    ) == sorted(lengths)


def test_packs_each_token_once_with_low_padding_overhead(spark, as_if_large):
    rows = [(n, random_text(n, 3 if n % 3 == 0 else n % 47)) for n in range(300)]
    rows += [
        (300, None),
        (301, random_text(1, 20_000)),
        (None, "no id"),
        (302, "twice"),
        (302, "twice"),
    ]
    packed = pack_pieces(
        with_clashing_columns(
            tokenize_into_pieces(corpus(spark, rows), tokenizer_path(), 64, 1)
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }
    pieces = packed.collect()
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        assert unpack_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.ids)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for sequence_id, sequence in sequences.items():
        assert sorted(spans_by_sequence[sequence_id]) == list(
            zip([0, *accumulate(sequence.lengths)], sequence.lengths)
        )
        padding = 0 if sequence.tokens.bit_count() == 1 else 64 - sequence.tokens
        assert (
            sequence.tokens <= 64
            and unpack_token_ids(sequence.ids)[sequence.tokens :] == [9] * padding
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(piece.length for piece in pieces) > 0.99 * 64 * len(sequences)

    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(
        (p.doc_id, p.start, p.doc_tokens, unpack_token_ids(p.ids)) for p in pieces
    ) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(corpus(spark, []), tokenizer_path(), 64, 1), 64
        ).count()
        == 0
    )
    pieces = spark.createDataFrame(
        [(1, 0, n) for n in (None, 0, 5, 65)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, 64)
