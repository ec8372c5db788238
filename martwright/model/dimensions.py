"""The product, geolocation, customer and seller dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from martwright.functions.money import ratio
from martwright.functions.parsing import is_non_empty
from martwright.functions.text import fold_case_and_accents
from martwright.operators.acceptance import is_valid_row, cast_columns
from martwright.operators.joins import lookup, lookup_with_fallback
from martwright.schemas import GEOLOCATION

CATEGORY_COLUMN = "product_category_name_english"
UNKNOWN_CATEGORY = "unknown"


def build_product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the dimension from accepted products, fixing misspelled column names and adding a non-null category.

    Untranslated categories fall back to their original name, so category totals include every product.
    """
    renamed = products.toDF(
        *(column.replace("lenght", "length") for column in products.columns)
    )
    return lookup_with_fallback(
        renamed,
        translations,
        "product_category_name",
        CATEGORY_COLUMN,
        UNKNOWN_CATEGORY,
    )


def build_geolocation_dimension(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix with the mean of all its submitted coordinates and a single city and state.

    City and state are each chosen independently as the last value in alphabetical order. This is arbitrary,
    but deterministic regardless of row order.
    """
    zip_column = "geolocation_zip_code_prefix"
    name_columns = ("geolocation_city", "geolocation_state")
    axes = ("geolocation_lat", "geolocation_lng")
    # Pre-aggregate by spelling so case and accent folding runs once per group instead of once per row.
    partial_aggregates = (
        cast_columns(geolocation.filter(is_valid_row(GEOLOCATION)), GEOLOCATION)
        .groupBy(zip_column, *name_columns)
        .agg(
            *(
                expr(f"{agg_func}({axis}) AS {axis}_{agg_func}")
                for axis in axes
                for agg_func in ("sum", "count")
            )
        )
    )
    return partial_aggregates.groupBy(zip_column).agg(
        *(
            ratio(f"sum({axis}_sum)", f"sum({axis}_count)", places=8).alias(axis)
            for axis in axes
        ),
        *(
            F.max(_name_sort_key(column)).getField("spelling").alias(column)
            for column in name_columns
        ),
    )


def with_coordinates(
    df: DataFrame, entity_type: str, geolocation: DataFrame
) -> DataFrame:
    """Left join coordinates onto accepted customers or sellers by zip prefix."""
    zip_column = f"{entity_type}_zip_code_prefix"
    coordinates = geolocation.selectExpr(
        f"geolocation_zip_code_prefix AS {zip_column}",
        "geolocation_lat AS latitude",
        "geolocation_lng AS longitude",
    )
    return lookup(df, coordinates, zip_column, "left")


def _name_sort_key(column: str) -> Column:
    """Return a case- and accent-insensitive sort key that breaks ties by exact spelling."""
    return when(
        is_non_empty(column),
        struct(
            fold_case_and_accents(column).alias("folded"), col(column).alias("spelling")
        ),
    )
