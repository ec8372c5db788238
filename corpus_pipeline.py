"""Convert raw documents to packed training tokens: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. Every stage except the last preserves its input columns,
regardless of their names, so stages can be skipped or reordered. Stages read only ``doc_id`` and the full ``text``,
and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.decontamination import decontaminate
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.frames import SMALL_BATCH_CONF, materialize_result
from martwright.llm.jobs import (
    CLEAN,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    fit_model_from_labels,
    read_table,
)
from martwright.llm.minhash import SimilarityConfig
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.packing import pack_pieces
from martwright.llm.quality import select_by_quality


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the labelled documents.

    Null texts and texts with no words are also dropped. Rows are scored independently, so null or duplicate ids
    have no effect.
    """
    # Scoring runs lazily when the caller writes the result, so this config must stay set after the call returns.
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))
    model = fit_model_from_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return select_by_quality(docs, model, min_grade=CLEAN)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    Null, empty and blank texts are treated as equal. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Rows with no words or a null id never match and are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of the item's words.

    Null and empty texts are kept. Rows are checked independently, so null or duplicate ids have no effect.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    A null or empty text yields only the end-of-document token. Rows with null or duplicate ids are packed too.
    """
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor only reruns
    tasks of the current stage. Intermediate results are cleaned up at the end.
    """

    def run_filter_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return docs

    _, final_stage = STAGES[-1]
    return materialize_result(
        spark, lambda: final_stage(spark, run_filter_stages(), sf_dir)
    )
