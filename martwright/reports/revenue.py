"""Revenue reports. Revenue is price plus freight for non-cancelled items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc

from martwright.functions.money import ratio
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.summaries import union_by_name
from martwright.reports.measures import (
    filter_dated_rows,
    item_sales_measures,
    month_labels,
    order_sales_measures,
    purchase_month,
)
from martwright.reports.views import categorised_items, product_sales, seller_sales
from martwright.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SELLERS


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, items, price, freight and revenue for each purchase month with sales, newest first."""
    orders = filter_dated_rows(
        open_warehouse(spark, source).live_orders("purchase_date_key")
    )
    return (
        orders.groupBy(purchase_month())
        .agg(*order_sales_measures())
        .select(
            *month_labels(),
            col("orders").alias("total_orders"),
            col("items").alias("total_items"),
            col("price").alias("total_price"),
            col("freight").alias("total_freight"),
            col("revenue").alias("total_revenue"),
        )
        .orderBy(desc("year"), desc("month"))
    )


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's sales labelled with its category names, highest revenue first.

    There is one row per product, so a category can appear many times. See :func:`order_value_by_segment` for
    category totals.
    """
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(product_sales)
    return (
        warehouse.describe(
            sales, DIM_PRODUCTS, CATEGORY_COLUMN, "product_category_name"
        )
        .transform(
            _select_sales_summary,
            "product_key",
            CATEGORY_COLUMN,
            "product_category_name",
        )
        .orderBy(desc("total_revenue"), "product_key")
        .drop("product_key")
    )


def seller_revenue(spark: SparkSession, source: Source, limit: int = 50) -> DataFrame:
    """Return the top sellers by revenue."""
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(seller_sales)
    return (
        warehouse.describe(
            sales, DIM_SELLERS, "seller_id", "seller_city", "seller_state"
        )
        .transform(_select_sales_summary, "seller_id", "seller_city", "seller_state")
        .orderBy(desc("total_revenue"), "seller_id")
        .limit(limit)
    )


def order_value_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order value per customer, per category and per seller in a single DataFrame.

    Each segment type requires a match only in its own dimension, so an item with an unknown seller still counts
    towards its customer and category. All three are aggregated in a single pass over the fact table.
    """
    warehouse = open_warehouse(spark, source)
    segments_expr = f"""stack(
        3,
        'by_customer', customer_key, NULL,
        'by_category', {CATEGORY_COLUMN}, product_category_name,
        'by_seller', seller_key, NULL
    ) AS (segment_type, segment_id, original_name)"""
    sales = (
        warehouse.view(categorised_items)
        .selectExpr("order_id", "price", "freight_value", segments_expr)
        .filter("segment_id IS NOT NULL")
        .groupBy("segment_type", "segment_id", "original_name")
        .agg(*item_sales_measures())
    )
    city_lookup = union_by_name(
        warehouse.dimension(table, f"{entity}_city").selectExpr(
            f"'by_{entity}' AS segment_type",
            f"{entity}_key AS segment_id",
            f"{entity}_city AS city",
            "true AS is_known",
        )
        for entity, table in (("customer", DIM_CUSTOMERS), ("seller", DIM_SELLERS))
    )
    return (
        sales.join(city_lookup, ["segment_type", "segment_id"], "left")
        .filter("is_known OR segment_type = 'by_category'")
        .select(
            "segment_type",
            "segment_id",
            coalesce("city", "original_name").alias("segment_detail"),
            col("orders").alias("order_count"),
            ratio("revenue", "orders").alias("avg_order_value"),
            col("revenue").alias("total_spend"),
        )
        .orderBy("segment_type", desc("avg_order_value"), "segment_id")
    )


def _select_sales_summary(sales: DataFrame, *labels: str) -> DataFrame:
    return sales.select(
        *labels,
        col("orders").alias("total_orders"),
        col("items").alias("total_items_sold"),
        col("price").alias("total_price"),
        col("freight").alias("total_freight"),
        col("revenue").alias("total_revenue"),
        ratio("price", "items").alias("avg_item_price"),
        ratio("revenue", "orders").alias("avg_order_value"),
    )
