"""The item and payment fact tables, which have different grains and share order header attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from martwright.functions.money import total
from martwright.functions.parsing import parse_date_key
from martwright.operators.joins import lookup
from martwright.schemas import DATE_KEYS, LIFECYCLE_STAGES

HEADER_COLUMNS = ("customer_key", "order_status", *DATE_KEYS)
ORDER_COLUMNS = ("order_id", *HEADER_COLUMNS)


def add_lifecycle_date_keys(orders: DataFrame) -> DataFrame:
    """Add a date key for each lifecycle timestamp. Expects the timestamps as raw strings."""
    return orders.withColumns(
        {stage.date_key: parse_date_key(stage.staged) for stage in LIFECYCLE_STAGES}
    )


def build_order_headers(orders: DataFrame) -> DataFrame:
    """Return the attributes that facts inherit from each accepted order: customer, status and five date keys."""
    return (
        add_lifecycle_date_keys(orders)
        .withColumnRenamed("customer_id", "customer_key")
        .selectExpr(*ORDER_COLUMNS)
    )


def build_item_fact(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Join typed items to their order headers, dropping items without an accepted order.

    Foreign keys are kept even if they have no matching dimension row. The zip prefix column is reserved and
    always null; the value is in the customer dimension.
    """
    return (
        lookup(items, headers, "order_id")
        .withColumnsRenamed({"product_id": "product_key", "seller_id": "seller_key"})
        .withColumn("customer_zip_code_prefix", lit(None).cast("string"))
    )


def payment_fact_rows(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Join typed payments to their order's customer and purchase date, whether or not the order has items."""
    return lookup(
        payments,
        headers.select("order_id", "customer_key", "purchase_date_key"),
        "order_id",
    )


def item_aggregations() -> list[Column]:
    """Return aggregations for the additive item measures. Revenue is the amount charged: price plus freight."""
    return [
        count("*").alias("items"),
        total("price").alias("price"),
        total("freight_value").alias("freight"),
        total("price + freight_value").alias("revenue"),
    ]
