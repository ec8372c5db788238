"""Payment reports. Payments for cancelled orders are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from martwright.functions.money import bucketise, percent, ratio, total
from martwright.model.warehouse import DELIVERED, Source, open_warehouse
from martwright.operators.joins import lookup
from martwright.reports.measures import sum_over_bands, grand_total, payment_measures
from martwright.schemas import TOTAL

# Bands for payment value and for payments per order, as (exclusive upper bound, label) pairs.
VALUE_BANDS = (
    (50, "Under $50"),
    (100, "$50-$100"),
    (250, "$100-$250"),
    (500, "$250-$500"),
)
SPLIT_BANDS = ((2, "Single Payment"), (4, "2-3 Payments"))


def payment_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage, value and average installments by payment type, highest value first."""
    avg_installments = ratio(
        "sum(payment_installments)", "count(payment_installments)"
    ).alias("avg_installments")
    payments = open_warehouse(spark, source).payments
    return (
        payments.groupBy("payment_type")
        .agg(*payment_measures(), avg_installments)
        .withColumn("grand_total", grand_total(payments, count("*")))
        .select(
            "payment_type",
            col("orders").alias("total_orders"),
            col("payments").alias("total_payments"),
            col("value").alias("total_payment_value"),
            ratio("value", "payments").alias("avg_payment_value"),
            "avg_installments",
            percent("payments", "grand_total").alias("pct_of_total"),
        )
        .orderBy(desc("total_payment_value"))
    )


def payment_value_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Group payments into five value bands, most payments first. Boundary values fall into the higher band."""
    payment_range = bucketise(col("payment_value"), VALUE_BANDS, "Over $500").alias(
        "payment_range"
    )
    return (
        open_warehouse(spark, source)
        .payments.groupBy(payment_range)
        .agg(*payment_measures())
        .withColumn("all_value", sum_over_bands("value"))
        .select(
            "payment_range",
            col("payments").alias("payment_count"),
            col("orders").alias("unique_orders"),
            col("value").alias("total_value"),
            ratio("value", "payments").alias("avg_payment_value"),
            percent("value", "all_value").alias("pct_of_total_revenue"),
        )
        .orderBy(desc("payment_count"))
    )


def multi_payment_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders into bands by payment count, most orders first."""
    orders = (
        open_warehouse(spark, source)
        .payments.groupBy("order_id")
        .agg(*payment_measures())
    )
    return (
        orders.groupBy(
            bucketise(col("payments"), SPLIT_BANDS, "4+ Payments").alias(
                "payment_pattern"
            )
        )
        .agg(count("*").alias("order_count"), total("value").alias("total_revenue"))
        .withColumn("all_orders", sum_over_bands("order_count"))
        .select(
            "payment_pattern",
            "order_count",
            ratio("total_revenue", "order_count").alias("avg_order_value"),
            "total_revenue",
            percent("order_count", "all_orders").alias("pct_of_orders"),
        )
        .orderBy(desc("order_count"))
    )


def payment_method_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return order delivery and cancellation rates by payment type, highest value first.

    Each payment is weighted by its order's item count (at least 1), so record counts and values are higher than
    in :func:`payment_methods`. The weight is applied by multiplication, avoiding a fan-out join to item rows.
    """
    warehouse = open_warehouse(spark, source)
    order_payments = warehouse.payments.groupBy("order_id", "payment_type").agg(
        *payment_measures()
    )
    return (
        lookup(
            order_payments,
            warehouse.orders("order_status").select(
                "order_id", "order_status", "items"
            ),
            "order_id",
            "left",
        )
        .withColumn("weight", coalesce("items", lit(1)))
        .groupBy("payment_type")
        .agg(
            count("*").alias("total_orders"),
            F.sum(col("payments") * col("weight")).alias("total_payment_records"),
            total("value * weight").alias("total_payment_value"),
            ratio("sum(value * weight)", "sum(payments * weight)").alias(
                "avg_payment_value"
            ),
            count_if(col("order_status") == DELIVERED).alias("successful_deliveries"),
            count_if(warehouse.is_cancelled).alias("cancelled_orders"),
        )
        .withColumn(
            "success_rate_pct", percent("successful_deliveries", "total_orders")
        )
        .withColumn(
            "cancellation_rate_pct", percent("cancelled_orders", "total_orders")
        )
        .orderBy(desc("total_payment_value"))
    )


def installment_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payment count and value for each positive installment count, most payments first.

    ``avg_installment_value`` averages the full payment value. Percentages are relative to all payments with a
    non-null installment count, including zero.
    """
    payments = open_warehouse(spark, source).payments.filter(
        "payment_installments IS NOT NULL"
    )
    return (
        payments.groupBy("payment_installments")
        .agg(*payment_measures())
        .withColumn("grand_total", grand_total(payments, total("payment_value")))
        .filter("payment_installments > 0")
        .select(
            "payment_installments",
            col("payments").alias("payment_records"),
            "orders",
            col("value").alias("total_value"),
            ratio("value", "payments").alias("avg_installment_value"),
            col("payment_installments").cast(TOTAL).alias("avg_installments_per_order"),
            percent("value", "grand_total").alias("pct_of_installment_revenue"),
        )
        .orderBy(desc("payment_records"))
    )
