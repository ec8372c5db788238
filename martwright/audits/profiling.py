"""Data profiling for staged tables, including quality issues masked by the model's fallbacks and averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from martwright.functions.money import coalesce_zero
from martwright.model.dimensions import CATEGORY_COLUMN, UNKNOWN_CATEGORY
from martwright.model.facts import item_aggregations
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.acceptance import blanks_to_null, is_valid_row, cast_columns
from martwright.operators.joins import lookup
from martwright.operators.summaries import SKETCH_BITS, merge_bucket, union_by_name
from martwright.schemas import DIM_PRODUCTS, EXPORTS, GEOLOCATION, TRANSLATIONS, Export


def staging_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every staged column: null and blank counts, min/max length and approximate distinct count.

    Each table is scanned once, and only counters and sketches are shuffled.
    """
    staging = open_warehouse(spark, source).staging
    return union_by_name(_profile_table(staging[export], export) for export in EXPORTS)


def category_translation_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return categories with no English translation, with their fallback name, product count and sales."""
    warehouse = open_warehouse(spark, source)
    translated = (
        warehouse.accepted(TRANSLATIONS)
        .filter(isnotnull(CATEGORY_COLUMN))
        .select("product_category_name")
    )
    products = warehouse.dimension(DIM_PRODUCTS, "product_category_name")
    sales = warehouse.live_items.groupBy("product_key").agg(*item_aggregations())
    return (
        lookup(products, translated, "product_category_name", "left_anti")
        .join(sales, "product_key", "left")
        .groupBy("product_category_name")
        .agg(
            coalesce("product_category_name", lit(UNKNOWN_CATEGORY)).alias("shown_as"),
            count("*").alias("products"),
            coalesce(F.sum("items"), lit(0)).alias("units_sold"),
            coalesce_zero("sum(revenue)").alias("revenue"),
        )
    )


def geolocation_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report distinct city and state spellings and the coordinate spread of each zip prefix's staged rows."""
    staged_df = (
        open_warehouse(spark, source)
        .staging[GEOLOCATION]
        .filter(is_valid_row(GEOLOCATION))
    )
    return (
        cast_columns(blanks_to_null(staged_df, GEOLOCATION), GEOLOCATION)
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("geolocation_city").alias("city_spellings"),
            count_distinct("geolocation_state").alias("state_spellings"),
            (F.max("geolocation_lat") - F.min("geolocation_lat"))
            .cast("decimal(12,8)")
            .alias("lat_spread"),
            (F.max("geolocation_lng") - F.min("geolocation_lng"))
            .cast("decimal(12,8)")
            .alias("lng_spread"),
            count_if(isnull("geolocation_lat") | isnull("geolocation_lng")).alias(
                "rows_without_position"
            ),
        )
    )


def _profile_table(staged_df: DataFrame, export: Export) -> DataFrame:
    partial_aggs = (f"""struct(
            count_if({column} IS NULL) AS nulls,
            count_if({column} = '') AS blanks,
            min(nullif(length({column}), 0)) AS shortest,
            max(nullif(length({column}), 0)) AS longest,
            hll_sketch_agg(nullif({column}, ''), {SKETCH_BITS}) AS sketch
        ) AS {column}""" for column in export.columns)
    final_aggs = (f"""struct(
            '{export.name}' AS table_name,
            '{column}' AS column_name,
            coalesce(sum(row_count), 0) AS total_rows,
            coalesce(sum({column}.nulls), 0) AS null_values,
            coalesce(sum({column}.blanks), 0) AS blank_values,
            min({column}.shortest) AS min_length,
            max({column}.longest) AS max_length,
            hll_sketch_estimate(hll_union_agg({column}.sketch)) AS approx_distinct
        )""" for column in export.columns)
    partial_df = staged_df.groupBy(merge_bucket()).agg(
        count("*").alias("row_count"), *map(expr, partial_aggs)
    )
    return partial_df.selectExpr(f"inline(array({', '.join(final_aggs)}))")
