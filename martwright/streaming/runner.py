"""Read streaming file sources and apply each micro-batch to a table store exactly once.

These streams have no watermark, because duplicates, conflicts and stale updates must be detected however late
they arrive. State therefore grows with the number of keys and is stored in RocksDB instead of on the heap.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from martwright.errors import IntegrityError
from martwright.operators.summaries import union_by_name
from martwright.schemas import Table
from martwright.session import default_settings
from martwright.sources.csv_records import is_exact_record, parse_records
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import TableStore, open_target

MALFORMED_LINES = "quarantine_streamed_lines"
# A line cannot contain a carriage return, so with this separator and quote the reader only skips the headers.
WHOLE_LINE_CSV_OPTIONS = {"header": "true", "sep": "\r\r", "quote": "\r"}

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default, it processes all available files and then stops.

    Set ``every`` to an interval such as ``"5 minutes"`` to poll for new files until the query is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamSource(NamedTuple):
    """Streaming DataFrames of parsed ``rows`` and, for CSV sources, the ``malformed`` lines that failed to parse."""

    rows: DataFrame
    malformed: DataFrame | None = None


def read_stream_source(
    spark: SparkSession, location: str, table: str, schema: str, trigger_config: Pace
) -> StreamSource:
    """Stream CSV files from ``<location>/<table>``, falling back to ``<location>/<table>.parquet``.

    Each CSV record is a single line, so files are splittable and an unclosed quote cannot corrupt other lines.
    """
    folder = Folder(spark, location)
    reader = spark.readStream
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if not folder.exists(table):
        # Use a glob pattern so the path can match either a single file or a directory.
        return StreamSource(
            reader.schema(schema).parquet(folder / f"{{{table}}}.parquet")
        )
    lines = (
        reader.schema("record string")
        .options(**WHOLE_LINE_CSV_OPTIONS)
        .csv(folder / table)
    )
    lines = lines.select(col("_metadata.file_path").alias("file"), "record")
    is_well_formed = is_exact_record("record", width=len(schema.split(",")))
    return StreamSource(
        parse_records(lines.filter(is_well_formed), schema),
        lines.filter(~is_well_formed),
    )


def run_stream(
    sources: Sequence[StreamSource],
    updates: DataFrame,
    apply_batch: Callable[[TableStore, DataFrame], None],
    table: Table,
    target: str | None,
    trigger_config: Pace,
) -> DataFrame:
    """Call ``apply_batch`` on each micro-batch of changed rows and return ``table`` when the query terminates.

    The batch ID is committed together with the batch's writes. If the query stops between that and Spark's own
    commit, the batch is replayed to restore state but is not reapplied. Batch IDs are specific to a checkpoint,
    so ``IntegrityError`` is raised if the checkpoint or the tables were lost or replaced. Malformed lines from
    ``sources`` are appended to a quarantine table.
    """
    spark = updates.sparkSession
    store = open_target(spark, target, table.name)
    checkpoint = Folder(spark, store.root / f"_checkpoints/{table.name}")
    progress_key = f"progress_of_{table.name}"
    mismatch_error = IntegrityError(
        f"{checkpoint.location} does not belong to the stored tables. Stream into a new target."
    )
    if progress_key in store.notes:
        query_id, last_batch_id = store.notes[progress_key]
        if not (
            checkpoint.exists(f"offsets/{last_batch_id}")
            and query_id == _read_query_id(checkpoint)
        ):
            raise mismatch_error
    malformed_streams = [
        lines.select(struct("*").alias("malformed"))
        for _, lines in sources
        if lines is not None
    ]

    @scratch_scope()
    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        _, last_applied_id = store.notes.get(progress_key, (None, -1))
        if batch_id not in (last_applied_id, last_applied_id + 1):
            raise mismatch_error
        # Materialize the batch so state is updated only once and later queries can use adaptive query execution.
        changes = materialize(batch, spark, compact=True)
        if batch_id == last_applied_id:
            return
        if malformed_streams:
            if not (
                lines := changes.filter("malformed IS NOT NULL").select("malformed.*")
            ).isEmpty():
                store.append(MALFORMED_LINES, lines)
            changes = changes.filter("malformed IS NULL").drop("malformed")
        apply_batch(store, changes)
        store.notes[progress_key] = (_read_query_id(checkpoint), batch_id)
        store.publish()

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        union_by_name([updates, *malformed_streams])
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch_once)
    )
    with default_settings(spark, STATE_STORE_SETTINGS):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint.location)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.read_table(table)


def _read_query_id(checkpoint: Folder) -> str | None:
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.exists("metadata")
        else None
    )
