"""Control totals that reconcile row counts and amounts between staging and the model."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.functions.money import total
from martwright.functions.parsing import is_non_empty
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.acceptance import cast_columns
from martwright.operators.summaries import union_by_name
from martwright.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    EXPORTS,
    FACT_ITEMS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    TOTAL,
    Table,
)

ONE_CENT = Decimal("0.01")
TOTAL_NAMES = {
    "price": "total_price",
    "freight_value": "total_freight",
    "payment_value": "total_payment_value",
}


def staging_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each staged table, for comparison with the counts reported by the source system."""
    staging = open_warehouse(spark, source).staging
    return union_by_name(
        staging[export].agg(
            lit(export.name).alias("table_name"), count("*").alias("total_rows")
        )
        for export in EXPORTS
    )


def reconcile_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare staged and modelled row counts for products, customers and sellers. The difference was quarantined."""
    warehouse = open_warehouse(spark, source)
    counts = union_by_name(
        df.agg(lit(table.name).alias("table_name"), count("*").alias(count_col))
        for table in (DIM_PRODUCTS, DIM_CUSTOMERS, DIM_SELLERS)
        for count_col, df in (
            ("stg_count", warehouse.staging[table.export]),
            ("dim_count", warehouse.dimension(table)),
        )
    )
    return (
        counts.groupBy("table_name")
        .agg(
            F.max("stg_count").alias("stg_count"), F.max("dim_count").alias("dim_count")
        )
        .withColumn("difference", col("stg_count") - col("dim_count"))
    )


def item_fact_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item fact's row count, total price and total freight. Here ``total_revenue`` excludes freight."""
    totals = open_warehouse(spark, source).items.agg(*_control_totals(FACT_ITEMS))
    return totals.toDF("total_fact_rows", "total_revenue", "total_freight")


def payment_fact_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment fact's row count and total payment value."""
    totals = open_warehouse(spark, source).payments.agg(*_control_totals(FACT_PAYMENTS))
    return totals.withColumnRenamed("row_count", "total_fact_rows")


def reconcile_item_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare row count, total price and total freight between all staged items and the item fact."""
    return _reconcile_fact(open_warehouse(spark, source), FACT_ITEMS)


def reconcile_payment_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare row count and total payment value between all staged payments and the payment fact."""
    return _reconcile_fact(open_warehouse(spark, source), FACT_PAYMENTS)


def orphaned_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged payments with no matching staged order. Rejected orders still count as a match."""
    staging = open_warehouse(spark, source).staging
    orders = (
        staging[ORDERS].filter(is_non_empty("order_id")).select("order_id").distinct()
    )
    orphans = (
        staging[PAYMENTS]
        .groupBy("order_id")
        .count()
        .join(orders, "order_id", "left_anti")
    )
    return orphans.agg(coalesce(F.sum("count"), lit(0)).alias("orphaned_payment_rows"))


def cross_fact_mismatches(
    spark: SparkSession, source: Source, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return orders present in both facts whose item and payment totals differ by more than ``tolerance``."""
    warehouse = open_warehouse(spark, source)
    item_totals = warehouse.orders().select(
        "order_id", col("revenue").alias("items_total")
    )
    payment_totals = warehouse.payments.groupBy("order_id").agg(
        total("payment_value").alias("payments_total")
    )
    return (
        item_totals.join(payment_totals, "order_id")
        .withColumn(
            "difference", (col("items_total") - col("payments_total")).cast(TOTAL)
        )
        .filter(F.abs("difference") > tolerance)
    )


def _control_totals(fact: Table) -> list[Column]:
    amount_totals = (
        total(amount).alias(TOTAL_NAMES[amount]) for amount in fact.export.amounts
    )
    return [count("*").alias("row_count"), *amount_totals]


def _reconcile_fact(warehouse: Warehouse, fact: Table) -> DataFrame:
    staged_df = cast_columns(warehouse.staging[fact.export], fact.export)
    return union_by_name(
        df.agg(lit(name).alias("source_table"), *_control_totals(fact))
        for name, df in ((fact.export.name, staged_df), (fact.name, warehouse[fact]))
    )
