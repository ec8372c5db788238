"""Jobs that run each corpus operator with production settings over a full table in a source folder.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    transform,
)

from martwright.llm.decontamination import build_contamination_report
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.frames import text_or_empty
from martwright.llm.identifiers import IDENTIFIER_KINDS
from martwright.llm.licences import fit_licence_model, scan_licences
from martwright.llm.minhash import SimilarityConfig
from martwright.llm.near_dedup import find_near_duplicates
from martwright.llm.packing import pack_pieces, tokenize_into_pieces
from martwright.llm.quality import QualityModel, fit_quality_model, grade_documents
from martwright.llm.sanitisation import sanitise
from martwright.llm.sharding import assign_shards
from martwright.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from martwright.llm.warc import find_captures, read_records, write_archive
from martwright.sources.scratch import new_scratch_path

JUNK, TOXIC, CLEAN = 0, 1, 2
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85, shingle_words=5)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fit_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model after mapping label flags to three grades: junk, high quality but toxic, and clean.

    Labels are ignored if a null flag leaves the grade undetermined.
    """
    grade = expr(f"""CASE
            WHEN quality = 0 THEN {JUNK}
            WHEN quality = 1 AND toxic = 1 THEN {TOXIC}
            WHEN quality = 1 AND toxic = 0 THEN {CLEAN}
        END""")
    return fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with token id checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labelled documents, grade every document, and keep those more likely clean than not."""
    docs = read_table(spark, source, "documents")
    return grade_documents(
        docs,
        fit_model_from_labels(docs, read_table(spark, source, "labels")),
        min_grade=CLEAN,
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the capture index, and return each record's metadata."""
    pages = read_table(spark, source, "pages")
    archive_path = target or new_scratch_path(spark, "archive")
    write_archive(pages, archive_path)
    return read_records(find_captures(pages, archive_path), archive_path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark item, allowing edits to up to 20% of the item's words."""
    return build_contamination_report(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Transitively group documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), NEAR_DUPLICATE_CONFIG
    )


def licence_families(spark: SparkSession, source: str) -> DataFrame:
    """Classify each document's licence family and list its licence statements as ``family:line``."""
    docs = read_table(spark, source, "documents")
    statements = _format_struct_array(col("findings"), "family", "line").alias(
        "statements"
    )
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id", "family", "probability", statements
    )


def mixture_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, stratified by source.

    Under the ``rows`` strategy, adding a shard moves rows across all shards, so ``grown_shard`` is null.
    """
    payload = text_or_empty("text").cast("binary")
    doc_metadata = read_table(spark, source, "documents").select(
        "doc_id",
        "source",
        (length(payload).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, source, "pages"),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Sanitise each document and report its identifier counts by kind and all changed spans as ``kind:start:end``."""
    identifiers = F.filter("spans", lambda span: span.kind.isin(*IDENTIFIER_KINDS))
    return sanitise(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in IDENTIFIER_KINDS
        ),
        sha2(_format_struct_array(identifiers, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_with_checksums(
        read_table(spark, source, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def exact_duplicate_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group documents that differ only in ASCII whitespace. The index is persisted to ``target`` if given."""
    return find_exact_duplicates(read_table(spark, source, "documents"), target)


def _format_struct_array(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string of comma-separated records with colon-separated fields."""
    return array_join(
        transform(
            records, lambda record: concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
