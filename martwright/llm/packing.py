"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths alone, which has at most one entry per possible
length regardless of corpus size. The plan gives the number of sequences for each *pattern* (combination of
lengths). Each piece is then assigned a position based on its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from martwright.llm.frames import (
    select_id_and_text,
    random_fraction,
    rank_by_fraction,
    materialize_result,
)
from martwright.llm.tokens import build_shared_encoder
from martwright.llm.words import iter_text_slices

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` sequences, each holding ``used`` tokens as ``runs`` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        *prior_runs, (last_length, repeats) = self.runs
        runs = (
            (*prior_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_sequences)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the ids into pieces every ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` offset within the document's ``doc_tokens`` tokens, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the EOS id. Rows
    with null or duplicate ids are tokenized too.
    """
    encode = build_shared_encoder(docs_df.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_id], ID_TYPE)
        for batch in iter_text_slices(batches):
            encoded = encode(batch["text"])
            token_counts = np.array([len(ids) + 1 for ids in encoded])
            doc_indices = np.repeat(
                np.arange(len(token_counts)), -(-token_counts // capacity)
            )
            starts = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(
                np.int32
            )
            flat_ids = np.concatenate(
                [part for ids in encoded for part in (ids, eos)], dtype=ID_TYPE
            )
            ids = pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, *map(pa.py_buffer, (offsets, flat_ids))],
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_text(docs_df).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece (doc_id, start, length) a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Existing columns with those two names are replaced; all others are preserved. Pieces of equal length are
    assigned in seeded random order, and duplicates each get their own position. Sequences are numbered from 0
    in pattern order, so shuffle them before training. Raises ``ValueError`` if a length is not between 1 and
    ``capacity``.
    """
    stored_df = materialize_result(
        pieces_df.sparkSession, lambda: pieces_df.drop("sequence_id", "offset")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(stored_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    # Small enough to broadcast: each length adds at most three patterns, each with fewer than sqrt(2 * capacity) runs.
    plan_df = stored_df.sparkSession.createDataFrame(
        _build_placement_table(shortest_pack_first(histogram, capacity))
    )
    length_shares_df = plan_df.groupBy("length").agg(
        (F.max("end_rank") / sum(histogram.values())).alias("share")
    )
    randomised_df = stored_df.select(
        struct("*").alias("piece"),
        "length",
        random_fraction(seed, "doc_id", "start").alias("fraction"),
    ).join(broadcast(length_shares_df), "length")
    return (
        rank_by_fraction(
            randomised_df, ["length"], ["piece.doc_id", "piece.start"], col("share")
        )
        .join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            "tokens",
            when(bit_count("tokens") == 1, concatenated_ids)
            .otherwise(padded_ids)
            .alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack lengths in descending order into the shortest sequences, opening new ones when they do not fit."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(shortest.sequences, remaining)
            heapq.heappush(patterns, shortest.extended(length, num_placed))
            if num_placed < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_placed),
                )
            remaining -= num_placed
        while remaining:
            repeats = min(capacity // length, remaining)
            heapq.heappush(
                patterns,
                Pattern(length * repeats, ((length, repeats),), remaining // repeats),
            )
            remaining %= repeats
    return patterns


def _build_placement_table(patterns: list[Pattern]) -> pa.Table:
    """Return one row per pattern run, with the rank range of its pieces and the first piece's sequence and offset."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in sorted(patterns, reverse=True):
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.sequences
            placements.append(
                (length, next_rank[length], end_rank, repeats, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += length * repeats
        first_sequence += pattern.sequences
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        PLACEMENT_COLUMNS,
    )
