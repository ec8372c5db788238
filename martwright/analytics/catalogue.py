"""Product catalogue analytics: ABC revenue classification, attribute-sales correlation and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    min_by,
    when,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import coalesce_zero, percent
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.facts import item_aggregations
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.ordering import add_running_totals
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import DIM_PRODUCTS, PRODUCT_ATTRIBUTES, TOTAL


def product_revenue_classes(
    spark: SparkSession, source: Source, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes from the cumulative revenue share of higher-ranked products.

    A product is class ``A`` if that share is below ``a_pct``, otherwise class ``B`` if it is below ``b_pct``.
    """
    products = _get_product_sales(open_warehouse(spark, source))
    running_totals = {"revenue_rank": lit(1), "cumulative_revenue": col("revenue")}
    ranked = add_running_totals(
        products, [desc("revenue"), "product_key"], running_totals
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    preceding_revenue_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    return ranked.select(
        col("product_key").alias("product_id"),
        "revenue",
        "revenue_rank",
        col("cumulative_revenue").cast(TOTAL),
        when(col("units") == 0, "unsold")
        .when(preceding_revenue_x100 < total_revenue * a_pct, "A")
        .when(preceding_revenue_x100 < total_revenue * b_pct, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def attribute_sales_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation between each product attribute and units sold, per category.

    The correlation is null if either variable is constant across the products where the attribute is non-null.
    """
    products = _get_product_sales(
        open_warehouse(spark, source), CATEGORY_COLUMN, *PRODUCT_ATTRIBUTES
    )
    has_variance = "min(value) < max(value) AND min(units) < max(units)"
    pearson = (
        "try_divide(covar_pop(value, units), stddev_pop(value) * stddev_pop(units))"
    )
    return (
        products.unpivot(
            [CATEGORY_COLUMN, "units"], list(PRODUCT_ATTRIBUTES), "attribute", "value"
        )
        .withColumn("units", when(isnotnull("value"), col("units")))
        .groupBy(CATEGORY_COLUMN, "attribute")
        .agg(
            count("value").alias("products"),
            expr(f"if({has_variance}, round({pearson}, 9), NULL) AS correlation"),
        )
    )


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the constant-price periods for each product and seller, with the change from the previous period.

    The exports have no price list, so the daily price is the minimum over that day's live items. The windows
    run over daily aggregates, so partition size is bounded by the number of days regardless of sales volume.
    """
    offer_keys = ("product_key", "seller_key")
    by_day = Window.partitionBy(*offer_keys).orderBy("day")
    return (
        filter_dated_rows(open_warehouse(spark, source).live_items)
        .dropna(subset=offer_keys)
        .groupBy(*offer_keys, date_from_key("purchase_date_key").alias("day"))
        .agg(F.min("price").alias("price"), count("*").alias("units"))
        .withColumn("price_before", lag("price").over(by_day))
        .withColumn("period", count_if(expr("NOT price <=> price_before")).over(by_day))
        .groupBy(*offer_keys, "period", "price")
        .agg(
            F.min("day").alias("first_sold_on"),
            F.max("day").alias("last_sold_on"),
            F.sum("units").alias("units_sold"),
            min_by("price_before", "day").alias("previous_price"),
        )
        .withColumn(
            "price_change_pct", percent("price - previous_price", "previous_price")
        )
    )


def _get_product_sales(warehouse: Warehouse, *columns: str) -> DataFrame:
    sales = warehouse.live_items.groupBy("product_key").agg(*item_aggregations())
    products = warehouse.dimension(DIM_PRODUCTS, *columns).join(
        sales, "product_key", "left"
    )
    units = coalesce("items", lit(0)).alias("units")
    return products.select(
        "product_key", *columns, units, coalesce_zero("revenue").alias("revenue")
    )
