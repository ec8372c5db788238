"""Partitioning and clustering of fact tables for data skipping, in place of database indexes.

Facts are partitioned by purchase month, so date range filters can prune partitions. Rows are sorted within each
partition, so Parquet column statistics skip most files for the leading sort key, and Bloom filters do the
same for the other lookup keys. Parquet omits the Bloom filter when a column is fully dictionary-encoded.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from martwright.functions.dates import month_from_key
from martwright.schemas import Table

MONTH_COLUMN = "purchase_month"


class DateRange(NamedTuple):
    """An inclusive range of purchase dates. ``None`` leaves that end unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows by purchase date, pruning month partitions if the partition column is present."""
        for bound, operator in ((self.first_day, ">="), (self.last_day, "<=")):
            if bound is not None:
                df = df.filter(f"purchase_date_key {operator} {bound:%Y%m%d}")
                df = (
                    df.filter(f"{MONTH_COLUMN} {operator} {bound:%Y%m}")
                    if MONTH_COLUMN in df.columns
                    else df
                )
        return df


def with_purchase_month(fact_df: DataFrame) -> DataFrame:
    """Add the month partition column. Rows without a purchase date go to the null partition."""
    return fact_df.withColumn(MONTH_COLUMN, month_from_key("purchase_date_key"))


def create_clustered_writer(fact_df: DataFrame, table: Table) -> DataFrameWriter:
    """Return a writer that partitions and clusters fact rows. The month column must already be present.

    Range partitioning uses the table's key as its last columns, so a skewed month or seller is spread over many
    tasks, while each task still writes to only a few month partitions.
    """
    sort_columns = [MONTH_COLUMN, *table.layout.sorted_by]
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in table.layout.bloom_filters
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    clustered_df = fact_df.repartitionByRange(
        *sort_columns, *table.key
    ).sortWithinPartitions(*sort_columns)
    return clustered_df.write.partitionBy(MONTH_COLUMN).options(**options)
