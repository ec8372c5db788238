"""Benchmark contamination detection using approximate matching of items against documents.

An item that is allowed k edits is split into k + 1 segments. By the pigeonhole principle, every occurrence contains
at least one segment unchanged. Each text is scanned once for the segments, and edit distance is computed only around
hits, with a bit-parallel algorithm (Myers, 1999). An edit inserts, deletes or replaces a word; case, punctuation and
spacing are ignored. The items are broadcast, so matching never shuffles the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize_result,
    text_or_empty,
)
from martwright.llm.words import (
    Words,
    extract_normalised_words,
    hash_ngrams,
    iter_text_slices,
)

BLOCK_BYTES = 32 << 20
PREFILTER_BITS = 24

MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, item_words long, edits long, end_word long"


class SegmentIndex(NamedTuple):
    """Segment index for a block of items, where item ``i`` has the word hashes ``words[bounds[i]:bounds[i + 1]]``.

    ``pieces`` holds the sorted segment hashes, and ``origins`` the item and offset of each. ``sieve`` is a prefilter
    on the hashes' leading bits, which lets most positions in a text skip the binary search.
    """

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    pieces: np.ndarray
    origins: np.ndarray
    piece_lengths: list[int]
    sieve: np.ndarray


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching benchmark item (item_id, text), with the minimum ``edits``.

    An item's edit budget is ``error_percent`` of its ``item_words``, rounded down, so short items must match exactly;
    callers should exclude items too short to be meaningful. ``end_word`` counts the document's words up to the end of
    the first best match, and ``text_hash`` distinguishes rows with null or duplicate ids. Null texts and texts without
    words never match, on either side. Duplicate items count once; duplicate documents are each reported.

    The items are broadcast in blocks of about ``block_bytes``, and the corpus is scanned once per block.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99.")
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))

    def match_block(block_id: int) -> DataFrame:
        block_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_segment_index(block_items, error_percent))
        )
        return texts.mapInArrow(
            lambda batches: _scan(batches, SegmentIndex(*broadcast_index.value)),
            MATCHES_SCHEMA,
        )

    return reduce(DataFrame.unionByName, map(match_block, range(num_blocks)))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items`` and closest match.

    ``closest_item`` has the fewest ``edits``, with ties broken by smallest id; both are null for a clean row.
    """
    matches = find_matches(docs, benchmark, error_percent).distinct()
    match_summary = matches.groupBy(
        struct("doc_id", "text_hash").alias("identity")
    ).agg(
        count("*").alias("n_items"), F.min(struct("edits", "item_id")).alias("closest")
    )
    return (
        docs.select(_row_key(docs).alias("identity"))
        .join(
            broadcast_if_small(
                materialize_result(docs.sparkSession, lambda: match_summary)
            ),
            "identity",
            "left",
        )
        .selectExpr(
            "identity.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.edits",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    matches = find_matches(docs, benchmark, error_percent).select(
        struct("doc_id", "text_hash").alias("identity")
    )
    contaminated_keys = broadcast_if_small(
        materialize_result(docs.sparkSession, matches.distinct)
    )
    return docs.join(
        contaminated_keys, _row_key(docs) == contaminated_keys["identity"], "left_anti"
    )


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and where the first such span ends.

    Each column of the distance matrix is encoded as bit vectors of its positive and negative vertical deltas,
    ``v_pos`` and ``v_neg``. The horizontal deltas are ``h_pos`` and ``h_neg``.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | (full_mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
        if distance < best[0]:
            best = (distance, end)
    return best


def _row_key(docs: DataFrame) -> Column:
    text_hash = xxhash64(coalesce(docs["text"], lit("")))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def _build_segment_index(block: pa.Table, error_percent: int) -> SegmentIndex:
    hashes, word_counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in iter_text_slices(block.to_batches()):
        words = extract_normalised_words(batch["text"])
        hashes.append(words.hashes())
        word_counts.append(np.diff(words.bounds))
    hashes, word_counts = np.concatenate(hashes), np.concatenate(word_counts)
    bounds = np.append(0, np.cumsum(word_counts))
    max_edits = word_counts * error_percent // 100

    items = np.repeat(
        np.arange(len(word_counts)), np.minimum(max_edits + 1, word_counts)
    )
    segment_numbers = np.arange(len(items)) - np.searchsorted(items, items)
    offsets, ends = (
        word_counts[items] * boundary // (max_edits[items] + 1)
        for boundary in (segment_numbers, segment_numbers + 1)
    )
    segment_hashes = np.zeros(len(items), np.uint64)
    lengths = np.unique(ends - offsets).tolist()
    for length in lengths:
        length_mask = ends - offsets == length
        segment_hashes[length_mask] = hash_ngrams(hashes, length)[
            (bounds[items] + offsets)[length_mask]
        ]

    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    order = np.argsort(segment_hashes)
    prefilter[segment_hashes >> np.uint64(64 - PREFILTER_BITS)] = True
    origins = np.column_stack([items, offsets])[order]
    return SegmentIndex(
        block["item_id"].to_pylist(),
        hashes,
        bounds,
        max_edits,
        segment_hashes[order],
        origins,
        lengths,
        prefilter,
    )


def _scan(
    batches: Iterator[pa.RecordBatch], index: SegmentIndex
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = extract_normalised_words(batch["text"])
        hashes = words.hashes()
        row_indices = []
        match_records = []
        for (row, item), starts in _find_candidate_starts(words, hashes, index).items():
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            pattern = index.words[index.bounds[item] : index.bounds[item + 1]].tolist()
            edits, end = _verify_candidates(
                pattern, text, starts, int(index.budgets[item])
            )
            if edits <= index.budgets[item]:
                row_indices.append(row)
                match_records.append((index.item_ids[item], len(pattern), edits, end))
        if row_indices:
            matches = batch.select(["doc_id", "text_hash"]).take(row_indices)
            for name, values in zip(
                ("item_id", "item_words", "edits", "end_word"), zip(*match_records)
            ):
                matches = matches.append_column(name, pa.array(values, pa.int64()))
            yield matches


def _find_candidate_starts(
    words: Words, hashes: np.ndarray, index: SegmentIndex
) -> dict[tuple[int, int], set[int]]:
    """Return candidate start offsets for each (text, item) pair, assuming no edits before the matching segment."""
    candidates = defaultdict(set)
    for length in index.piece_lengths:
        ngram_hashes = hash_ngrams(hashes, length)
        positions = np.flatnonzero(
            index.sieve[ngram_hashes >> np.uint64(64 - PREFILTER_BITS)]
        )
        range_starts, range_ends = (
            np.searchsorted(index.pieces, ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        hits = np.column_stack(
            [rows, positions - words.bounds[rows], range_starts, range_ends]
        )[range_starts < range_ends]
        for row, position, range_start, range_end in hits.tolist():
            for item, offset in index.origins[range_start:range_end].tolist():
                candidates[row, item].add(position - offset)
    return candidates


def _verify_candidates(
    pattern: list[int], text: np.ndarray, starts: set[int], max_edits: int
) -> tuple[int, int]:
    """Return the best match near any of ``starts``. Overlapping windows are merged, so no word is scanned twice."""
    windows = []
    for start in sorted(starts):
        low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            low = windows.pop()[0]
        windows.append((low, high))
    matches = (
        (find_best_match(pattern, text[low:high].tolist()), low)
        for low, high in windows
    )
    return min((edits, low + end) for (edits, end), low in matches)
