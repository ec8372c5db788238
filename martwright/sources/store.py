"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode clears a folder before writing to it, so an interrupted job leaves a corrupt
table. Here every write goes to a new folder, and a small manifest, written last, lists the folders that
make up each table::

    <root>/_manifests/0000000003.json
    <root>/<table>/write=<id>/[purchase_month=<YYYYMM>/]part-*.parquet

Files are never modified or deleted, so a reader keeps a consistent snapshot of the version it opened. Each root
supports only one writer at a time.
"""

import json
import logging
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.operators.changes import (
    IS_DELETED,
    apply_changes,
    get_latest_per_key,
    semi_join_keys,
)
from martwright.operators.joins import lookup
from martwright.operators.sieve import bloom_filter_matches
from martwright.schemas import Table
from martwright.sources.files import PARQUET_CODEC, Folder
from martwright.sources.layout import (
    MONTH_COLUMN,
    create_clustered_writer,
    with_purchase_month,
)
from martwright.sources.scratch import new_scratch_path

# At this limit, change sets are merged into one, or compacted into the table if they reach this fraction of its size.
MAX_PENDING_CHANGE_SETS = 16
COMPACTION_THRESHOLD = 0.1

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


def conform_to_schema(rows: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Select the table's columns in their declared order and types, followed by ``extra_exprs``."""
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()),
        *extra_exprs,
    )


@dataclass
class _ManifestEntry:
    """A table's manifest entry. ``changes`` lists the folders of upserts by ``key`` that are not yet compacted."""

    schema: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


class TableStore:
    """The tables under one root, as of its latest manifest plus this instance's unpublished writes.

    Other readers see those writes only after :meth:`publish`. ``notes`` holds metadata, such as the last
    batch of a stream, that must be committed atomically with the tables it describes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        manifest_files = self.root.names("_manifests/*.json")
        manifest = (
            json.loads(self.root.read_text(f"_manifests/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def holds(self, name: str) -> bool:
        return name in self._entries

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows of a table. Fact tables include ``purchase_month`` for partition pruning.

        ``keys`` holds distinct values of one or more key columns. It filters the rows before pending changes are
        merged, which is much cheaper than filtering afterwards.
        """
        if not self.holds(name):
            raise KeyError(f"{self.root.location} holds no table {name}")

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else lookup(
                    bloom_filter_matches(rows, keys), keys, keys.columns, "left_semi"
                )
            )

        entry = self._entries[name]
        rows = filter_by_keys(self._scan(name, entry.folders, entry.schema))
        return (
            apply_changes(rows, filter_by_keys(self._pending(name)), entry.key)
            if entry.changes
            else rows
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        self._entries[name] = _ManifestEntry(
            rows.schema.toDDL(), [self._save(name, rows)]
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return only the newly stored rows."""
        folder = self._save(name, rows)
        entry = self._entries.setdefault(name, _ManifestEntry(rows.schema.toDDL(), []))
        entry.folders.append(folder)
        return self._scan(name, [folder], entry.schema)

    def write_table(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table using its declared schema and layout, and return the stored rows."""
        rows = conform_to_schema(rows, table)
        if table.layout is None:
            return self.write(table.name, rows)
        rows = with_purchase_month(rows)
        folder = self.new_folder()
        create_clustered_writer(rows, table).parquet(
            self.root / f"{table.name}/{folder}", compression=PARQUET_CODEC
        )
        partitions = self.root.names(f"{table.name}/{folder}/{MONTH_COLUMN}=*")
        self._entries[table.name] = _ManifestEntry(
            rows.schema.toDDL(), [f"{folder}/{name}" for name in partitions]
        )
        return self.read_table(table)

    def read_table(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table with only its declared columns. Returns an empty DataFrame if it was never written."""
        if not self.holds(table.name):
            return self._scan(
                table.name,
                [],
                ", ".join(f"{name} {dtype}" for name, dtype in table.types.items()),
            )
        return self.read(table.name, keys).selectExpr(*table.columns)

    def upsert(self, table: Table, changes_df: DataFrame) -> None:
        """Apply one change per key: an upsert, or a delete if ``is_deleted`` is true.

        Only the changes are written. They are merged on read until :meth:`compact` applies them to the base table.
        """
        if not self.holds(table.name):
            self.write_table(table, changes_df.filter(~col(IS_DELETED)))
            return
        entry = self._entries[table.name]
        changes_df = conform_to_schema(
            changes_df, table, IS_DELETED, f"{len(entry.changes)} AS change_set"
        )
        entry.changes.append(
            self._save(
                table.name,
                with_purchase_month(changes_df) if table.layout else changes_df,
            )
        )
        entry.key = list(table.key)
        if len(entry.changes) < MAX_PENDING_CHANGE_SETS:
            return
        if self._size(table.name, entry.changes) >= COMPACTION_THRESHOLD * self._size(
            table.name, entry.folders
        ):
            self.compact(table)
        else:
            entry.changes = [
                self._save(
                    table.name,
                    self._pending(table.name).withColumn("change_set", lit(0)),
                )
            ]

    def compact(self, table: Table) -> None:
        """Merge pending changes into the base table."""
        if self._entries[table.name].changes:
            self._rewrite(table, self._pending(table.name))

    def forget(self, name: str) -> None:
        """Drop a table from the next manifest. Its files are retained for readers of earlier versions."""
        self._entries.pop(name, None)

    def publish(self) -> None:
        """Commit all unpublished writes atomically. Raises if another job has published in the meantime."""
        version = self.version + 1
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        manifest = {"version": version, "tables": tables, "notes": self.notes}
        self.root.create_text(
            f"_manifests/{version:010d}.json", json.dumps(manifest, indent=1)
        )
        self.version = version
        log.info("Published version %d of %s", version, self.root.location)

    def unused_folders(self) -> list[str]:
        """List folders from earlier versions and failed writes that this version does not reference.

        They are safe to delete once no job is writing and no reader still uses those versions.
        """
        referenced = {note for note in self.notes.values() if isinstance(note, str)}
        for name, entry in self._entries.items():
            referenced |= {
                f"{name}/{folder}" for folder in (*entry.folders, *entry.changes)
            }
        all_folders = []
        for name in self.root.names("*"):
            for path in (
                f"{name}/{folder}" for folder in self.root.names(f"{name}/write=*")
            ):
                all_folders += [
                    f"{path}/{month}"
                    for month in self.root.names(f"{path}/{MONTH_COLUMN}=*")
                ] or [path]
        return [
            self.root / folder for folder in all_folders if folder not in referenced
        ]

    def new_folder(self) -> str:
        """Return a unique folder name that will not collide with earlier or failed writes."""
        return f"write=v{self.version + 1}-{uuid4().hex[:12]}"

    def _save(self, name: str, rows: DataFrame) -> str:
        folder = self.new_folder()
        rows.write.parquet(self.root / f"{name}/{folder}", compression=PARQUET_CODEC)
        return folder

    def _size(self, name: str, folders: list[str]) -> int:
        return sum(self.root.size(f"{name}/{folder}") for folder in folders)

    def _scan(self, name: str, folders: list[str], schema: str) -> DataFrame:
        base_path = self.root / name
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in folders))
            .drop("write")
        )

    def _rewrite(self, table: Table, changes_df: DataFrame) -> None:
        """Rewrite a table with changes applied. For fact tables, only the affected month partitions are rewritten."""
        entry = self._entries[table.name]
        affected_folders = entry.folders
        if table.layout:
            matched_df = semi_join_keys(
                self._scan(table.name, affected_folders, entry.schema),
                changes_df,
                table.key,
            )
            months_df = matched_df.select(MONTH_COLUMN).union(
                with_purchase_month(changes_df.filter(~col(IS_DELETED))).select(
                    MONTH_COLUMN
                )
            )
            partitions = tuple(
                f"{MONTH_COLUMN}={month or NULL_PARTITION}"
                for (month,) in months_df.distinct().collect()
            )
            affected_folders = [
                folder for folder in affected_folders if folder.endswith(partitions)
            ]
        rows = self._scan(table.name, affected_folders, entry.schema).drop(MONTH_COLUMN)
        self.write_table(table, apply_changes(rows, changes_df, table.key))
        self._entries[table.name].folders += [
            folder for folder in entry.folders if folder not in affected_folders
        ]

    def _pending(self, name: str) -> DataFrame:
        entry = self._entries[name]
        changes_df = self._scan(
            name, entry.changes, f"{entry.schema}, {IS_DELETED} boolean, change_set int"
        )
        if len(entry.changes) > 1:
            changes_df = get_latest_per_key(changes_df, entry.key, ["change_set"])
        return changes_df.drop("change_set")


def open_target(spark: SparkSession, target: str | None, label: str) -> TableStore:
    """Open the output store at ``target``, or a new one in scratch storage if no target is given."""
    return TableStore(spark, target or new_scratch_path(spark, label))


def publish_table(
    spark: SparkSession, target: str | None, name: str, rows: DataFrame
) -> DataFrame:
    """Overwrite and publish one table under ``target``, and return the stored rows."""
    store = open_target(spark, target, name)
    stored_df = store.write(name, rows)
    store.publish()
    return stored_df
