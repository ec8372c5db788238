"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Every distinct shingle set is indexed under each (coordinate, value) of its signature. Two documents are a
candidate pair if they collide in at least ``min_matches`` of those posting lists, and get an edge if their full
shingle sets meet the similarity threshold. The lists are never expanded into all pairs:

1. **Prefix filtering.** A document that must collide T times can be omitted from its T - 1 longest lists, which
   is where boilerplate ends up. Those lists are only probed for pairs that collide in a shorter one.
2. **Pivots.** Each member of a list is compared with its pivot, the most representative member. This takes
   linear time and resolves nearly every member, even in a list containing a third of the corpus.
3. **Skip merging.** Lists with the same pivot overlap heavily, so they are merged. Where their members are not
   yet known to be connected, they are split into tiles of bounded size. Each tile counts collisions only for
   the pairs that could still add an edge.

No list is truncated. Only members that do not match their pivot are compared with the whole list, and the tiles
distribute that work across the cluster.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
)

from martwright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize_result,
    exclude_ids,
)
from martwright.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from martwright.llm.words import iter_text_slices
from martwright.operators.graph import to_bidirectional_edges, connected_components
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize

# A tile is two blocks of about this many shingles. Short documents count as TYPICAL_SHINGLES.
BLOCK_SHINGLES = 200_000
TYPICAL_SHINGLES = 500
COORDINATES_PER_STEP = 32

TILE_KEYS = ["pivot_id", "low_block", "high_block"]


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The component id is the smallest id in the document's connected component, and the document with that id is
    kept. Texts are not truncated. A text that is null or has no words has no shingles and matches nothing. A row
    with a null id also matches nothing and is kept with a null component. Duplicate rows count once. An id that
    is used for different texts gets a row for each and may connect their components.
    """
    texts = select_id_and_text(docs)

    def compute() -> DataFrame:
        sketches = materialize(
            texts.mapInArrow(
                lambda batches: map(config.sketch, iter_text_slices(batches)),
                SKETCH_SCHEMA,
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        candidates = materialize(_find_candidate_docs(valid_sketches, config))
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
        components = _find_duplicate_components(
            materialize(candidates.join(candidate_texts, "doc_id")),
            config,
            block_shingles,
        )

        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        digest_components = representatives.join(
            components, "doc_id", "left"
        ).selectExpr("digest", "coalesce(smallest, doc_id) AS smallest")
        return lookup(
            sketches.drop("signature").distinct(), digest_components, "digest", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(smallest < doc_id, smallest, doc_id) AS component_id",
            "doc_id <=> component_id AS kept",
        )

    return materialize_result(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`find_near_duplicates`. Rows sharing an id are kept or dropped together."""
    return exclude_ids(
        docs, find_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )


def _find_candidate_docs(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return distinct shingle sets in enough shared posting lists to match, with their keys, shortest list first.

    ``oddness`` is low for a document whose signature values are all common, such as the original of many variants.
    """

    def explode_postings(df: DataFrame, *columns: str) -> DataFrame:
        exploded = df.select(*columns, posexplode("signature"))
        return exploded.selectExpr(*columns, "shiftleft(bigint(pos), 32) + col AS key")

    posting_counts = (
        explode_postings(sketches).groupBy("key").count().filter("count > 1")
    )
    distinct_sketches = sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
    )
    return (
        lookup(
            explode_postings(distinct_sketches, "doc_id", "n_shingles"),
            posting_counts,
            "key",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            expr("sort_array(collect_list(struct(count, key))).key AS posted"),
            expr("sum(1000000 div count - 1000000) AS oddness"),
        )
        .withColumn("prefix_size", size("posted") - config.min_matches + 1)
        .filter("prefix_size > 0")
    )


def _find_duplicate_components(
    candidates: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each candidate's ``doc_id`` with the ``smallest`` id in its connected component."""
    postings = candidates.selectExpr(
        "doc_id",
        "n_shingles",
        "oddness",
        "explode(slice(posted, 1, prefix_size)) AS key",
    )
    pivots = postings.groupBy("key").agg(
        F.min(struct("oddness", "doc_id")).alias("pivot")
    )
    pivot_pairs = materialize(
        lookup(postings, pivots, "key")
        .selectExpr("doc_id", "n_shingles", "pivot.doc_id AS pivot_id", "pivot.oddness")
        .filter("doc_id != pivot_id")
        .distinct()
    )
    verified_pairs = materialize(
        _verify_pivot_pairs(pivot_pairs.drop("n_shingles"), candidates, config)
    )
    labels = verified_pairs.groupBy("doc_id").agg(
        min_by("pivot_id", struct("oddness", "pivot_id")).alias("label")
    )
    labels = broadcast_if_small(materialize(labels))

    def add_labels(df: DataFrame) -> DataFrame:
        """Add a ``label`` column. Documents with the same label are known to be connected."""
        return df.join(labels, "doc_id", "left").withColumn(
            "label", coalesce("label", "doc_id")
        )

    pivot_edges = add_labels(
        add_labels(verified_pairs).selectExpr("label AS other", "pivot_id AS doc_id")
    ).drop("doc_id")
    tile_edges = _find_tile_edges(
        _assign_tiles(add_labels(pivot_pairs), block_shingles), candidates, config
    )
    edges = pivot_edges.filter("label != other").unionByName(tile_edges)
    components = connected_components(
        materialize(to_bidirectional_edges(edges, "label", "other").distinct())
    )

    members = lookup(
        add_labels(candidates.select("doc_id")),
        components.toDF("label", "component"),
        "label",
        "left",
    )
    members = materialize(
        members.selectExpr(
            "doc_id", "coalesce(component, label) AS component"
        ).distinct()
    )
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return lookup(members, min_doc_ids, "component").drop("component")


def _verify_pivot_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``pivot_id``) pairs that reach ``min_matches`` and pass the exact Jaccard check."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_pivot_shingles = lru_cache(maxsize=1)(config.shingles)
        for batch in batches:
            is_match = [
                config.holds(
                    config.shingles(text.as_py()),
                    get_pivot_shingles(pivot_text.as_py()),
                )
                for text, pivot_text in zip(batch["text"], batch["pivot_text"])
            ]
            yield batch.drop_columns(["text", "pivot_text"]).filter(
                pa.array(is_match, pa.bool_())
            )

    candidate_docs = candidates.select("doc_id", "posted", "text")
    return (
        pairs.join(candidate_docs, "doc_id")
        .join(candidate_docs.toDF("pivot_id", "pivot_posted", "pivot_text"), "pivot_id")
        .filter(size(array_intersect("posted", "pivot_posted")) >= config.min_matches)
        .select(*pairs.columns, "text", "pivot_text")
        .mapInArrow(verify_batches, pairs.schema)
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign the members of each pivot's merged list to tiles so that any two with different labels share a tile.

    Members with the list's highest-weight label get separate blocks, which never need comparing with each other.
    """
    weight = least(greatest("n_shingles", lit(TYPICAL_SHINGLES)), lit(block_shingles))
    block_counts = (
        members.groupBy("pivot_id", "label")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("pivot_id")
        .agg(
            F.max(struct("weight", "label")).alias("core"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > core.weight")
        .selectExpr(
            "pivot_id",
            "core.label AS core_label",
            f"int(ceil(core.weight / {block_shingles})) AS core_blocks",
            f"int(ceil((weight - core.weight) / {block_shingles})) AS loose_blocks",
        )
    )
    block_expr = "if(label = core_label, loose_blocks + pmod(hash(doc_id), core_blocks), pmod(hash(doc_id), loose_blocks))"
    partners_expr = (
        "sequence(0, loose_blocks + if(label = core_label, 0, core_blocks) - 1)"
    )
    return (
        lookup(members, block_counts, "pivot_id")
        .selectExpr(
            "pivot_id",
            "doc_id",
            "label",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _find_tile_edges(
    tile_assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified (``label``, ``other``) edges that form a spanning forest within each tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        get_shingles = lru_cache(maxsize=None)(
            lambda row: config.shingles(tile["text"][row].as_py())
        )
        labels, edges = tile["label"].to_pylist(), []
        for left, right in zip(
            *(rows.tolist() for rows in _find_colliding_pairs(tile, config))
        ):
            left_label, right_label = labels[left], labels[right]
            if left_label != right_label and config.holds(
                get_shingles(left), get_shingles(right)
            ):
                edges.append((left_label, right_label))
                labels = [
                    left_label if label == right_label else label for label in labels
                ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["label", "other"]
        )

    tiles = tile_assignments.join(
        candidates.select("doc_id", "n_shingles", "posted", "text"), "doc_id"
    ).groupBy(*TILE_KEYS)
    return tiles.applyInArrow(find_spanning_edges, "label long, other long")


def _find_colliding_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that reach ``min_matches``, most similar first.

    A pair is pruned if it is already connected, if its set sizes rule out a match, or as soon as it has too many
    mismatched coordinates to reach the threshold.
    """
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    blocks, labels, sizes = (
        tile[name].to_numpy() for name in ("block", "label", "n_shingles")
    )
    size_mask = 100 * np.minimum.outer(
        sizes, sizes
    ) >= config.percent * np.maximum.outer(sizes, sizes)
    pair_mask = (
        np.outer(blocks == low_block, blocks == high_block)
        & np.not_equal.outer(labels, labels)
        & size_mask
    )
    left, right = np.nonzero(
        np.triu(pair_mask) if low_block == high_block else pair_mask
    )

    values = _get_coordinate_values(tile, config.coordinates)
    mismatches = np.zeros(len(left), np.int64)
    for start in range(0, config.coordinates, COORDINATES_PER_STEP):
        chunk = slice(start, start + COORDINATES_PER_STEP)
        mismatches += (values[left, chunk] != values[right, chunk]).sum(axis=1)
        can_match = config.coordinates - mismatches >= config.min_matches
        left = left[can_match]
        right = right[can_match]
        mismatches = mismatches[can_match]
    order = np.argsort(mismatches, kind="stable")
    return left[order], right[order]


def _get_coordinate_values(tile: pa.Table, num_coordinates: int) -> np.ndarray:
    """Rebuild signatures from posting keys, filling unshared coordinates with a negative sentinel unique to each row."""
    posting_keys = tile["posted"].combine_chunks()
    keys = posting_keys.flatten().to_numpy()
    rows = posting_keys.value_parent_indices().to_numpy()
    values = np.repeat(
        -1 - np.arange(len(tile), dtype=np.int32)[:, None], num_coordinates, axis=1
    )
    values[rows, keys >> 32] = keys & 0xFFFFFFFF
    return values
