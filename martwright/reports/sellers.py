"""Seller performance reports. Only sellers in the seller dimension are listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
)

from martwright.functions.money import percent, ratio, total
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import DELIVERED, Source, open_warehouse
from martwright.operators.joins import lookup
from martwright.reports.views import product_sales, seller_category_sales, seller_sales
from martwright.schemas import DIM_PRODUCTS, DIM_SELLERS

SELLER_COLUMNS = ("seller_id", "seller_city", "seller_state")


def seller_category_share(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the top seller-category pairs by revenue, with each seller's share of category revenue.

    Category revenue includes sales by unknown sellers, so it is computed before they are filtered out.
    """
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(seller_category_sales)
    products = warehouse.view(product_sales)
    products = warehouse.describe(products, DIM_PRODUCTS, CATEGORY_COLUMN)
    category_totals = products.groupBy(CATEGORY_COLUMN).agg(
        total("revenue").alias("market")
    )
    sort_order = (desc("revenue"), "seller_id", CATEGORY_COLUMN)
    return (
        warehouse.describe(sales, DIM_SELLERS, *SELLER_COLUMNS)
        .transform(lookup, category_totals, CATEGORY_COLUMN)
        .select(
            *SELLER_COLUMNS,
            CATEGORY_COLUMN,
            "orders",
            col("items").alias("units_sold"),
            "revenue",
            ratio("price", "items").alias("avg_price"),
            percent("revenue", "market").alias("pct_category_market_share"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )


def seller_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sellers, distinct customers and revenue by seller city, highest revenue first.

    Coordinates are averaged over items, so a city's location is weighted towards its highest-volume sellers.
    """
    warehouse = open_warehouse(spark, source)
    location_columns = ("seller_state", "seller_city")
    return (
        warehouse.describe(
            warehouse.live_items,
            DIM_SELLERS,
            *location_columns,
            "latitude",
            "longitude",
        )
        .groupBy(*location_columns)
        .agg(
            count_distinct("seller_key").alias("seller_count"),
            count_distinct("customer_key").alias("unique_customers_reached"),
            count_distinct("order_id").alias("total_orders"),
            total("price + freight_value").alias("total_revenue"),
            ratio("sum(latitude)", "count(latitude)", places=4, digits=11).alias(
                "avg_latitude"
            ),
            ratio("sum(longitude)", "count(longitude)", places=4, digits=11).alias(
                "avg_longitude"
            ),
        )
        .orderBy(desc("total_revenue"))
    )


def seller_reliability(
    spark: SparkSession, source: Source, orders_above: int = 10
) -> DataFrame:
    """Return cancellation and on-time delivery rates per seller, lowest on-time rate first.

    Only sellers with more than ``orders_above`` orders of any status are included.
    ``cancelled_orders`` and ``delivered_orders`` count items, so the cancellation rate can exceed 100.
    """
    warehouse = open_warehouse(spark, source)
    sellers = (
        warehouse.items.groupBy("seller_key")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_if(warehouse.is_cancelled).alias("cancelled_orders"),
            count_if(col("order_status") == DELIVERED).alias("delivered_orders"),
            count_if(
                expr("customer_delivered_date_key <= estimated_delivery_date_key")
            ).alias("punctual"),
            count("customer_delivered_date_key").alias("arrived"),
        )
        .filter(col("total_orders") > orders_above)
    )
    return (
        warehouse.describe(sellers, DIM_SELLERS, *SELLER_COLUMNS)
        .select(
            *SELLER_COLUMNS,
            "total_orders",
            "cancelled_orders",
            "delivered_orders",
            percent("cancelled_orders", "total_orders").alias("cancellation_rate"),
            percent("punctual", "arrived").alias("on_time_delivery_rate"),
        )
        .orderBy(asc_nulls_first("on_time_delivery_rate"), "seller_id")
    )


def seller_scaling(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, basket size and order value for each seller with sales, highest revenue first."""
    warehouse = open_warehouse(spark, source)
    sales = warehouse.view(seller_sales)
    return (
        warehouse.describe(sales, DIM_SELLERS, *SELLER_COLUMNS)
        .select(
            *SELLER_COLUMNS,
            col("orders").alias("total_orders"),
            col("items").alias("total_items_sold"),
            ratio("items", "orders").alias("avg_items_per_order"),
            col("revenue").alias("total_revenue"),
            ratio("revenue", "orders").alias("avg_order_value"),
            ratio("price", "items").alias("avg_item_price"),
        )
        .orderBy(desc("total_revenue"), "seller_id")
    )


def freight_cost_ratio(
    spark: SparkSession, source: Source, limit: int = 50
) -> DataFrame:
    """Return the seller-category pairs with the highest freight cost as a percentage of price."""
    warehouse = open_warehouse(spark, source)
    return (
        warehouse.describe(
            warehouse.view(seller_category_sales), DIM_SELLERS, *SELLER_COLUMNS
        )
        .select(
            *SELLER_COLUMNS,
            CATEGORY_COLUMN,
            col("items").alias("items_sold"),
            ratio("price", "items").alias("avg_item_price"),
            ratio("freight", "items").alias("avg_freight_cost"),
            percent("freight", "price").alias("freight_as_pct_of_price"),
            col("price").alias("total_price"),
            col("freight").alias("total_freight"),
        )
        .orderBy(
            desc_nulls_last("freight_as_pct_of_price"), "seller_id", CATEGORY_COLUMN
        )
        .limit(limit)
    )
