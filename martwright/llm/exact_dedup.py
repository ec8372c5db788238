"""Exact deduplication using an extendible hash index on shared storage. Everything runs in Spark SQL.

A text's *key* is a hash of its content. The *directory* maps the leading bits of a key to a *bucket*, which covers
one range of keys. The directory starts with a single slot and doubles until no bucket overflows; only overflowing
buckets split, while the others are referenced by twice as many slots (Fagin, Nievergelt, Pippenger and Strong,
1979). To handle hash collisions, texts with equal keys are compared byte for byte, and distinct ones form a chain::

    <location>/directory   slot, local_depth, bucket (the first key of its range)
    <location>/entries     bucket, key, chain, content, text_sha256, keep_id, group_size
    <location>/settings    global_depth, ignored, bucket_capacity, key_bits (written last, as the commit marker)

Only texts whose key occurs more than once are stored or compared. Duplicates are partially aggregated before each
shuffle, so even a text that makes up a third of the corpus reaches its bucket's task as one row.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from martwright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize_result,
)
from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize, scratch_scope

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY_BITS = 62
BUCKET_CAPACITY = 4096


class IndexSettings(NamedTuple):
    """The settings an index was built with. Later batches must be keyed with the same settings."""

    ignored: str
    bucket_capacity: int
    key_bits: int


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index. Its directory has ``2 ** global_depth`` slots."""

    directory: DataFrame
    entries: DataFrame
    global_depth: int
    settings: IndexSettings

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "HashIndex":
        global_depth, *settings = spark.read.parquet(f"{location}/settings").first()
        directory, entries = (
            spark.read.parquet(f"{location}/{table_name}")
            for table_name in ("directory", "entries")
        )
        return cls(directory, entries, global_depth, IndexSettings(*settings))

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up a new batch, returning each row's ``doc_id`` and the ``keep_id`` of its indexed duplicate, or null.

        The index does not store the content of unique texts, so chains are searched by SHA-256 here.
        """
        keyed_docs = _with_content_key(docs, self.settings).select(
            "doc_id", "key", _sha256()
        )
        return self.probe(keyed_docs, "text_sha256").select("doc_id", "keep_id")

    @scratch_scope()
    def extended(self, docs: DataFrame, location: str) -> "HashIndex":
        """Merge a batch into a copy of this index in the new folder ``location``, leaving this index unchanged.

        A text that is already indexed, as matched by :meth:`find`, retains its ``keep_id`` and only its group grows.
        New texts are grouped as in :func:`find_exact_duplicates`, and overflowing buckets split. The entries are
        rewritten, but earlier documents are not reread. Not idempotent: a batch added twice is counted twice.
        """
        _, keyed_docs = _compute_keys_and_rows(docs, self.settings)
        existing_entries = self.entries.drop("bucket", "chain").withColumn(
            "is_new", lit(False)
        )
        all_entries = existing_entries.unionByName(
            _group_duplicate_texts(keyed_docs).withColumn("is_new", lit(True))
        )
        text_groups = all_entries.groupBy("key", "text_sha256").agg(
            F.max("content").alias("content"),
            min_by("keep_id", "is_new").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        return _build_index(
            materialize(all_entries.select("key").distinct()),
            text_groups,
            self.settings,
            location,
        )

    def probe(self, df: DataFrame, match_col: str) -> DataFrame:
        """Look up each row's bucket by ``key``, then left-join the chain entry with the same ``match_col`` value."""
        bucketed_df = _assign_buckets(
            df, self.directory, self.settings.key_bits - self.global_depth
        )
        join_keys = ["bucket", "key", match_col]
        return lookup(
            bucketed_df,
            self.entries.select(*join_keys, "keep_id", "group_size"),
            join_keys,
            "left",
        )


def find_exact_duplicates(
    docs: DataFrame,
    location: str | None = None,
    ignored: str = ASCII_WHITE_SPACE,
    bucket_capacity: int = BUCKET_CAPACITY,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing every match of the regex ``ignored``; the digest is of
    this normalised text. Null, empty and blank texts therefore form one group. Each group keeps the row with the most
    code points in its original text, breaking ties by smallest id, nulls last. Identical rows are each counted and
    returned. The index is written to the new folder ``location``, or is temporary if none is given.
    A bucket splits when it holds more than ``bucket_capacity`` keys.
    """
    settings = IndexSettings(ignored, bucket_capacity, key_bits)

    def compute() -> DataFrame:
        keys, keyed_docs = _compute_keys_and_rows(docs, settings)
        matches = _build_index(
            keys, _group_duplicate_texts(keyed_docs), settings, location
        ).probe(keyed_docs, "content")
        return matches.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    return materialize_result(docs.sparkSession, compute)


def drop_exact_duplicates(
    docs: DataFrame, ignored: str = ASCII_WHITE_SPACE
) -> DataFrame:
    """Deduplicate by text, keeping the row that :func:`find_exact_duplicates` selects, with all its columns.

    If that row occurs more than once, one copy is kept.
    """

    def find_affected_keys() -> DataFrame:
        row_counts = (
            find_exact_duplicates(docs, ignored=ignored)
            .groupBy("doc_id", "text_sha256", "kept")
            .count()
        )
        return row_counts.filter("NOT kept OR count > 1").select(
            _row_key("doc_id", "text_sha256"), "kept"
        )

    affected_keys = materialize_result(docs.sparkSession, find_affected_keys)
    row_key = _row_key(
        "doc_id",
        sha2(regexp_replace(coalesce(docs["text"], lit("")), ignored, ""), 256),
    )
    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(affected_keys), "identity", "left_anti"
    )
    repeated_keys = affected_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unaffected_docs.select("row.*")
    deduplicated_docs = keyed_docs.join(
        broadcast_if_small(repeated_keys), "identity", "left_semi"
    ).dropDuplicates(["identity"])
    return unaffected_docs.unionByName(deduplicated_docs).select("row.*")


def _with_content_key(docs: DataFrame, settings: IndexSettings) -> DataFrame:
    normalised_docs = select_id_and_text(docs).select(
        "doc_id",
        length("text").alias("length"),
        regexp_replace("text", settings.ignored, "").alias("content"),
    )
    return normalised_docs.withColumn(
        "key", shiftrightunsigned(xxhash64("content"), 64 - settings.key_bits)
    )


def _compute_keys_and_rows(
    docs: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct keys, and every row with its key and digest. Only rows sharing a key retain their content."""
    keyed_docs = _with_content_key(docs, settings)
    key_counts = materialize(keyed_docs.groupBy("key").count())
    duplicate_keys = broadcast_if_small(key_counts.filter("count > 1"))
    content = (
        when(col("count").isNotNull(), col("content")).otherwise("").alias("content")
    )
    return key_counts, materialize(
        keyed_docs.join(duplicate_keys, "key", "left").select(
            "doc_id", "length", "key", _sha256(), content
        )
    )


def _build_index(
    keys: DataFrame,
    text_groups: DataFrame,
    settings: IndexSettings,
    location: str | None,
) -> HashIndex:
    spark = keys.sparkSession

    def write_table(table_name: str, df: DataFrame) -> DataFrame:
        if location is None:
            return materialize(df)
        df.write.parquet(f"{location}/{table_name}")
        return spark.read.schema(df.schema).parquet(f"{location}/{table_name}")

    depth, directory = _grow_directory(
        keys, settings.bucket_capacity, settings.key_bits
    )
    directory = write_table("directory", directory)
    entries = write_table(
        "entries",
        _assign_chain_positions(
            _assign_buckets(text_groups, directory, settings.key_bits - depth)
        ),
    )
    if location is not None:
        metadata = {"global_depth": depth, **settings._asdict()}
        write_table(
            "settings",
            spark.range(1, numPartitions=1).select(
                *(lit(metadata[name]).alias(name) for name in metadata)
            ),
        )
    return HashIndex(directory, entries, depth, settings)


def _sha256() -> Column:
    return sha2("content", 256).alias("text_sha256")


def _row_key(doc_id: str, text_sha256: Column | str) -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return struct(
        col(doc_id).cast("long").alias("id"), xxhash64(text_sha256).alias("text")
    ).alias("identity")


def _grow_directory(
    keys: DataFrame, capacity: int, key_bits: int
) -> tuple[int, DataFrame]:
    """Return the required global depth and the directory, doubled that many times."""

    def count_keys_per_slot(depth: int) -> DataFrame:
        return keys.groupBy(shiftright("key", key_bits - depth).alias("slot")).count()

    # Start the search at the minimum depth that could hold all the keys.
    global_depth = (max(keys.count() - 1, 0) // capacity).bit_length()
    while (
        global_depth < key_bits
        and not count_keys_per_slot(global_depth)
        .filter(col("count") > capacity)
        .isEmpty()
    ):
        global_depth += 1
    overflowing_slots = materialize(
        count_keys_per_slot(global_depth)
        .withColumn("depth", explode(sequence(lit(0), lit(global_depth))))
        .groupBy("depth", expr(f"shiftright(slot, {global_depth} - depth) AS slot"))
        .agg(F.sum("count").alias("load"))
        .filter(col("load") > capacity)
    )
    overflowing_slots = broadcast_if_small(overflowing_slots)
    directory = keys.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS slot", "0 AS local_depth"
    )
    for depth in range(global_depth):
        directory = directory.join(
            overflowing_slots.filter(col("depth") == depth), "slot", "left"
        ).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(load IS NOT NULL) AS local_depth",
        )
    first_key = f"shiftleft(shiftright(slot, {global_depth} - local_depth), {key_bits} - local_depth)"
    return global_depth, directory.withColumn("bucket", expr(first_key))


def _assign_buckets(df: DataFrame, directory: DataFrame, unused_bits: int) -> DataFrame:
    slots = broadcast_if_small(directory.select("slot", "bucket"))
    return (
        df.withColumn("slot", shiftright("key", unused_bits))
        .join(slots, "slot")
        .drop("slot")
    )


def _group_duplicate_texts(keyed_docs: DataFrame) -> DataFrame:
    sort_key = expr("struct(-length AS brevity, doc_id IS NULL AS nameless, doc_id)")
    return keyed_docs.groupBy("key", "text_sha256", "content").agg(
        F.min(sort_key).getField("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )


def _assign_chain_positions(text_groups: DataFrame) -> DataFrame:
    """Range-partition by bucket and assign each distinct text a position in its key's collision chain."""
    chain_position = (
        row_number().over(
            Window.partitionBy("bucket", "key").orderBy("content", "text_sha256")
        )
        - 1
    )
    return text_groups.repartitionByRange("bucket").select(
        "bucket",
        "key",
        chain_position.alias("chain"),
        "content",
        "text_sha256",
        "keep_id",
        "group_size",
    )
