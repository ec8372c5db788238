"""Aggregations shared by several reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, month, year

from martwright.functions.dates import month_name, month_start
from martwright.functions.money import total
from martwright.model.facts import item_aggregations


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null purchase date."""
    return df.filter("purchase_date_key IS NOT NULL")


def item_sales_measures() -> list[Column]:
    """Return the ``orders``, ``items``, ``price``, ``freight`` and ``revenue`` measures for item-level rows."""
    return [count_distinct("order_id").alias("orders"), *item_aggregations()]


def order_sales_measures() -> list[Column]:
    """Return the same measures as :func:`item_sales_measures` for order-level rows."""
    amount_totals = (
        total(column).alias(column) for column in ("price", "freight", "revenue")
    )
    return [count("*").alias("orders"), F.sum("items").alias("items"), *amount_totals]


def payment_measures() -> list[Column]:
    """Return the ``orders``, ``payments`` and ``value`` measures for payment rows."""
    return [
        count_distinct("order_id").alias("orders"),
        count("*").alias("payments"),
        total("payment_value").alias("value"),
    ]


def purchase_month() -> Column:
    """Return the grouping key for monthly reports."""
    return month_start("purchase_date_key").alias("month_start")


def month_labels() -> list[Column]:
    """Return the ``year``, ``month`` and ``month_name`` columns for rows grouped by :func:`purchase_month`."""
    return [
        year("month_start").alias("year"),
        month("month_start").cast("tinyint").alias("month"),
        month_name("month_start").alias("month_name"),
    ]


def sum_over_bands(measure: Column | str) -> Column:
    """Sum a measure over all rows.

    The window is unpartitioned, so use this only on results already aggregated into a few fixed bands.
    """
    return F.sum(measure).over(Window.partitionBy())


def grand_total(df: DataFrame, measure: Column) -> Column:
    """Aggregate a measure over all rows as a scalar subquery.

    Use this when the number of groups depends on the data. The subquery reads only the columns it needs.
    """
    return df.agg(measure).scalar()
