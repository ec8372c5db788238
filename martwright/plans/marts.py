"""Data marts derived from both fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from martwright.functions.money import total
from martwright.model.warehouse import Source, open_warehouse
from martwright.sources.store import publish_table


def order_summary_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish one row per order in either fact table, aggregating before the join to avoid double counting.

    ``main_payment_type`` is the type of the largest payment, with ties going to the earliest payment.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ("order_id", "customer_key", "purchase_date_key")
    items = warehouse.items.groupBy(*group_keys).agg(
        count("*").alias("item_count"),
        count_distinct("product_key").alias("product_count"),
        count_distinct("seller_key").alias("seller_count"),
        total("price + freight_value").alias("items_total"),
    )
    payments = warehouse.payments.groupBy(*group_keys).agg(
        count("*").alias("payment_count"),
        total("payment_value").alias("payments_total"),
        expr(
            "max_by(payment_type, struct(payment_value, -payment_sequential)) AS main_payment_type"
        ),
    )
    summary = (
        items.alias("i")
        .join(payments.alias("p"), "order_id", "full")
        .selectExpr(
            "order_id",
            "coalesce(i.customer_key, p.customer_key) AS customer_key",
            "coalesce(i.purchase_date_key, p.purchase_date_key) AS purchase_date_key",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("item_count", "product_count", "seller_count")
            ),
            "items_total",
            "coalesce(payment_count, 0) AS payment_count",
            "payments_total",
            "main_payment_type",
        )
    )
    return publish_table(spark, target, "order_summary_mart", summary)
