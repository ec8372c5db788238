"""Load the CSV exports into staging. All columns stay strings, so no data is lost before validation."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from martwright.errors import IntegrityError
from martwright.operators.summaries import union_by_name
from martwright.schemas import EXPORTS, Export
from martwright.session import run_concurrently
from martwright.sources.csv_records import (
    CSV_FORMAT,
    has_content,
    is_exact_record,
    join_quoted_lines,
    parse_records,
    quote_count,
)
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.staging import reset_staging
from martwright.sources.store import TableStore, open_target


def read_export(
    spark: SparkSession,
    folder: str,
    export: Export,
    csv_options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, int]:
    """Read ``<export>.csv``, or all files in the ``<export>`` subfolder, and return the rows and expected row count.

    Columns are matched by position, and each file's header is skipped. Quotes are escaped by doubling, backslashes
    are literal, and quoted line breaks are preserved. Records are counted by quote parity, independently of the parser.
    Raises ``IntegrityError`` with the file name if a quote is unclosed or extends into later records.

    For other dialects, pass ``csv_options`` for Spark's CSV reader. It then fails on malformed rows by default, but
    also supplies the expected row count, so that count is no longer independent.
    """
    path = _resolve_export_path(spark, folder, export)
    reader = spark.read.schema(export.schema).options(header=True, **CSV_FORMAT)
    if csv_options:
        strict_options = {
            "multiLine": "true",
            "mode": "FAILFAST",
            "unescapedQuoteHandling": "RAISE_ERROR",
        }
        df = reader.options(**{**strict_options, **csv_options}).csv(path)
        return df, df.count()

    single_line_count, multiline_files = _count_lines(spark.read.text(path))
    if not multiline_files:
        return reader.csv(path), single_line_count
    is_multiline_file = col("_metadata.file_path").isin(multiline_files)
    records_df = materialize(
        join_quoted_lines(spark.read.text(path, lineSep="\n").filter(is_multiline_file))
    )
    is_well_formed = when(col("number") == 1, is_exact_record("record")).otherwise(
        is_exact_record("record", len(export.fields))
    )
    for file_path, record_number, _ in records_df.filter(
        col("record").rlike(r"[\r\n]") & ~is_well_formed
    ).take(1):
        raise IntegrityError(
            f"A quote in record {record_number} of {file_path} runs on into later lines."
        )
    records_df = records_df.filter("number > 1")
    df = (
        reader.csv(path)
        .filter(~is_multiline_file)
        .unionByName(parse_records(records_df, export.schema))
    )
    return df, single_line_count + records_df.count()


@scratch_scope()
def stage_exports(
    store: TableStore,
    folder: str,
    expected_rows: Mapping[str, int] | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> None:
    """Write all eight staging tables, replacing any previous load, without publishing them.

    Raises ``IntegrityError`` if a table's row count does not match its source files or ``expected_rows``.
    """

    def stage_export(export: Export) -> None:
        df, source_count = read_export(store.spark, folder, export, csv_options)
        stored_count = store.write(export.name, df).count()
        for expected_count in (
            source_count,
            (expected_rows or {}).get(export.name, source_count),
        ):
            if stored_count != expected_count:
                raise IntegrityError(
                    f"{export.name} should have {expected_count} rows, but {stored_count} were stored."
                )

    reset_staging(store)
    run_concurrently(store.spark, [partial(stage_export, export) for export in EXPORTS])


def load_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    expected_rows: Mapping[str, int] | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage and publish the CSV exports in the ``source`` folder, and return a profile of each staged column."""
    store = open_target(spark, target, "staging")
    stage_exports(store, source, expected_rows, csv_options)
    store.publish()
    return union_by_name(
        _profile_columns(store.read(export.name), export) for export in EXPORTS
    )


def _resolve_export_path(spark: SparkSession, folder: str, export: Export) -> str:
    source_folder = Folder(spark, folder)
    return source_folder / (
        export.name if source_folder.exists(export.name) else f"{export.name}.csv"
    )


def _count_lines(lines_df: DataFrame) -> tuple[int, list[str]]:
    """Return the row count of files with only single-line records, and the paths of files with multiline records."""
    file_stats_df = (
        lines_df.filter(has_content("value"))
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(
            count("*").alias("lines"),
            count_if(quote_count("value") % 2 == 1).alias("odd_lines"),
        )
    )
    single_line_count, multiline_files, unclosed_quote_file = file_stats_df.selectExpr(
        "sum(if(odd_lines = 0, lines - 1, 0))",
        "collect_list(file) FILTER (WHERE odd_lines > 0)",
        "min(file) FILTER (WHERE odd_lines % 2 = 1)",
    ).first()
    if unclosed_quote_file:
        raise IntegrityError(f"{unclosed_quote_file} ends inside quotes.")
    return single_line_count or 0, multiline_files


def _profile_columns(staged_df: DataFrame, export: Export) -> DataFrame:
    profile_exprs = (f"""struct(
            '{export.name}' AS table_name,
            '{column}' AS column_name,
            count(*) AS total_rows,
            count({column}) AS filled_values,
            coalesce(sum(length({column})), 0) AS total_characters
        )""" for column in export.columns)
    return staged_df.selectExpr(f"inline(array({', '.join(profile_exprs)}))")
