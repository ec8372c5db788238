"""Product sales reports. Only non-cancelled items with a match in the product dimension are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnotnull, row_number

from martwright.functions.money import ratio
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import Source, open_warehouse
from martwright.reports.measures import (
    filter_dated_rows,
    item_sales_measures,
    month_labels,
    purchase_month,
)
from martwright.reports.views import categorised_items, product_sales
from martwright.schemas import DIM_PRODUCTS


def top_products(spark: SparkSession, source: Source, limit: int = 50) -> DataFrame:
    """Rank the top products by revenue. The unpartitioned window is applied after the limit, so it stays small."""
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(product_sales)
    sort_order = (desc("total_revenue"), "product_key")
    return (
        warehouse.describe(sales, DIM_PRODUCTS, CATEGORY_COLUMN)
        .select(
            "product_key",
            CATEGORY_COLUMN,
            col("orders").alias("total_orders"),
            col("items").alias("units_sold"),
            col("price").alias("total_price"),
            col("freight").alias("total_freight"),
            col("revenue").alias("total_revenue"),
            ratio("price", "items").alias("avg_price"),
        )
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("revenue_rank", row_number().over(Window.orderBy(*sort_order)))
    )


def category_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, units and revenue by English category name and month, newest first, then by revenue."""
    warehouse = open_warehouse(spark, source)
    return (
        filter_dated_rows(warehouse.view(categorised_items))
        .filter(isnotnull(CATEGORY_COLUMN))
        .groupBy(purchase_month(), CATEGORY_COLUMN)
        .agg(*item_sales_measures())
        .select(
            *month_labels(),
            CATEGORY_COLUMN,
            "orders",
            col("items").alias("units_sold"),
            "revenue",
            ratio("price", "items").alias("avg_price"),
        )
        .orderBy(desc("year"), desc("month"), desc("revenue"))
    )


def product_attributes_vs_sales(
    spark: SparkSession, source: Source, units_above: int = 5, limit: int = 50
) -> DataFrame:
    """Return weight, size, photo count and sales for the top products by units sold."""
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(product_sales).filter(col("items") > units_above)
    attributes = (
        "product_id",
        CATEGORY_COLUMN,
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )
    return (
        warehouse.describe(sales, DIM_PRODUCTS, *attributes)
        .select(
            *attributes,
            col("items").alias("units_sold"),
            ratio("price", "items").alias("avg_price"),
            col("revenue").alias("total_revenue"),
        )
        .orderBy(desc("units_sold"), "product_id")
        .limit(limit)
    )
