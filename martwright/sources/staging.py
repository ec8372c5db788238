"""Access to the staged exports and input feeds in a folder.

A folder is either a :class:`TableStore` or contains one ``<table>.parquet`` per table. Staged tables
are never rewritten. Rows that arrive later are stored separately as numbered *revisions*, and a revision
supersedes all earlier rows with the same key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from martwright.operators.acceptance import normalized_key_columns
from martwright.operators.changes import get_latest_per_key, anti_join_keys
from martwright.operators.sieve import bloom_filter_matches
from martwright.schemas import (
    EXPORT_LINES_SCHEMA,
    EXPORTS,
    LOOKUP_REQUESTS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    ORDERS,
    Export,
)
from martwright.sources.files import Folder
from martwright.sources.store import TableStore

STAGING_FOLDER_KEY = "staging_folder"
APPLIED_FILES = "applied_files"
APPLIED_UPDATES = "applied_updates"


class Staging(dict[Export, DataFrame]):
    """A lazily loaded mapping from each export to its staged rows, with revisions applied.

    ``up_to`` excludes revisions after that version. ``within`` is a materialized, single-column DataFrame of distinct
    keys. Exports whose first column has the same name are filtered to those keys before revisions are applied.
    """

    def __init__(
        self,
        store: TableStore,
        up_to: int | None = None,
        within: DataFrame | None = None,
    ):
        super().__init__()
        self.store = store
        self._up_to, self._within = up_to, within
        external_path = store.notes.get(STAGING_FOLDER_KEY)
        self._origin = (
            Staging(TableStore(store.spark, external_path), within=within)
            if external_path
            else None
        )

    def __missing__(self, export: Export) -> DataFrame:
        if self._origin is None:
            df = self._narrowed(
                _read_parquet(self.store, export.name, export.schema), export
            )
        else:
            df = self._origin[export]
        if self.store.holds(_revisions(export)):
            revisions_df = self._narrowed(self.store.read(_revisions(export)), export)
            if self._up_to is not None:
                revisions_df = revisions_df.filter(col("revision") <= self._up_to)
            df = _apply_revisions(df, revisions_df, export)
        self[export] = df
        return df

    def _narrowed(self, df: DataFrame, export: Export) -> DataFrame:
        if self._within is None or self._within.columns != export.columns[:1]:
            return df
        return bloom_filter_matches(df, self._within).join(
            self._within, export.columns[0], "left_semi"
        )


def has_staging(store: TableStore) -> bool:
    """Return whether a store contains staged tables or links to external ones."""
    return (
        STAGING_FOLDER_KEY in store.notes
        or store.holds(ORDERS.name)
        or store.root.exists(f"{ORDERS.name}.parquet")
    )


def link_external_staging(store: TableStore, folder: str) -> None:
    """Point a store at the staged tables in ``folder`` instead of copying them. They must not change afterwards."""
    external_path = Folder(store.spark, folder).location
    if external_path != store.root.location:
        reset_staging(store)
        store.notes[STAGING_FOLDER_KEY] = external_path


def write_revision(store: TableStore, export: Export, df: DataFrame) -> DataFrame:
    """Write a revision that supersedes all staged rows with the same keys, and return the stored rows.

    ``df`` must have one row per key. For an export without a key, the rows are simply appended.
    """
    revision_df = df.selectExpr(*export.columns, f"{store.version + 1} AS revision")
    return store.append(_revisions(export), revision_df).drop("revision")


def reset_staging(store: TableStore) -> None:
    """Clear the staging state for a new full load, which supersedes all previous deliveries and updates."""
    for name in (
        *(export.name for export in EXPORTS),
        *map(_revisions, EXPORTS),
        APPLIED_FILES,
        APPLIED_UPDATES,
    ):
        store.forget(name)
    store.notes.pop(STAGING_FOLDER_KEY, None)


def read_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order change feed. Each row is a full snapshot of an order after one change."""
    return _read_parquet(
        TableStore(spark, folder), "order_updates", ORDER_UPDATES_SCHEMA
    )


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery of unparsed CSV files, with one row per line."""
    return _read_parquet(TableStore(spark, folder), "export_lines", EXPORT_LINES_SCHEMA)


def read_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read user lookup requests against the fact tables, with one row per request."""
    return _read_parquet(
        TableStore(spark, folder), "lookup_requests", LOOKUP_REQUESTS_SCHEMA
    )


def _read_parquet(store: TableStore, name: str, schema: str) -> DataFrame:
    if store.holds(name):
        return store.read(name)
    return store.spark.read.schema(schema).parquet(store.root / f"{name}.parquet")


def _revisions(export: Export) -> str:
    return f"{export.name}_revisions"


def _apply_revisions(
    staged_df: DataFrame, revisions_df: DataFrame, export: Export
) -> DataFrame:
    if not export.key:
        return staged_df.unionByName(revisions_df.drop("revision"))
    join_key = struct(*normalized_key_columns(export))
    revisions_df = revisions_df.withColumn("key", join_key)
    unchanged_df = anti_join_keys(
        staged_df.withColumn("key", join_key), revisions_df, ["key"]
    )
    latest_df = get_latest_per_key(revisions_df, ["key"], ["revision"]).drop("revision")
    return unchanged_df.unionByName(latest_df).drop("key")
