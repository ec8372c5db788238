"""Sales seasonality and trend reports. Only non-cancelled orders are included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    dayofweek,
    desc,
    expr,
    format_string,
    inline,
    lag,
    lit,
    month,
    struct,
    when,
    year,
)

from martwright.functions.dates import day_name, is_weekend, date_from_key, month_name
from martwright.functions.money import percent, ratio, total
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.reports.measures import (
    sum_over_bands,
    filter_dated_rows,
    month_labels,
    order_sales_measures,
    purchase_month,
)


def seasonal_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by day of week, by month across all years, and by quarter. ``avg_order_value`` is per item."""
    quarter = F.quarter("day")
    periods = array(
        _period_struct("by_day_of_week", day_name("day"), lit(None).cast("int")),
        _period_struct("by_month", month_name("day"), month("day")),
        _period_struct(
            "by_quarter", format_string("Q%d %d", quarter, year("day")), quarter
        ),
    )
    return (
        filter_dated_rows(_aggregate_daily_sales(open_warehouse(spark, source)))
        .select("*", inline(periods))
        .groupBy("period_type", "period_label", "period_number")
        .agg(*_daily_rollup_measures())
        .orderBy("period_type", "period_number", "period_label")
    )


def weekend_vs_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by day of week, starting with Sunday.

    ``avg_order_value`` is per item. Percentages are relative to all non-cancelled orders, including those without
    a purchase date.
    """
    return (
        _aggregate_daily_sales(open_warehouse(spark, source))
        .groupBy(
            when(is_weekend("day"), "Weekend").otherwise("Weekday").alias("day_type"),
            day_name("day").alias("day_name"),
            dayofweek("day").alias("day_of_week"),
        )
        .agg(*_daily_rollup_measures())
        .withColumn("all_orders", sum_over_bands("orders"))
        .withColumn("pct_of_total_orders", percent("orders", "all_orders"))
        .filter("day_of_week IS NOT NULL")
        .orderBy("day_of_week")
        .drop("day_of_week", "all_orders")
    )


def trend_breaks(
    spark: SparkSession, source: Source, threshold_pct: int = 20
) -> DataFrame:
    """Compare each month to the previous month with sales, newest first, and flag changes above ``threshold_pct``.

    The flag uses the unrounded change, so a month can show 20.00 and still exceed the default threshold.
    """
    # The unpartitioned window is safe: it has one row per month, and a calendar spans at most 1,200 months.
    month_window = Window.orderBy("month_start")
    has_revenue_shift, has_volume_shift = (
        expr(
            f"{previous} != 0 AND abs({current} - {previous}) * 100 > abs({previous}) * {threshold_pct}"
        )
        for current, previous in (
            ("revenue", "revenue_before"),
            ("orders", "orders_before"),
        )
    )
    status = (
        when(has_revenue_shift, "Significant Shift")
        .when(has_volume_shift, "Volume Shift")
        .otherwise("Normal")
    )
    return (
        filter_dated_rows(
            open_warehouse(spark, source).live_orders(
                "customer_key", "purchase_date_key"
            )
        )
        .groupBy(purchase_month())
        .agg(
            *order_sales_measures(),
            count_distinct("customer_key").alias("unique_customers"),
        )
        .withColumns(
            {
                f"{name}_before": lag(name).over(month_window)
                for name in ("revenue", "orders")
            }
        )
        .filter("orders_before IS NOT NULL")
        .select(
            *month_labels(),
            "orders",
            "unique_customers",
            "revenue",
            ratio("revenue", "orders").alias("avg_order_value"),
            percent("revenue - revenue_before", "revenue_before").alias(
                "revenue_pct_change"
            ),
            percent("orders - orders_before", "orders_before").alias(
                "order_volume_pct_change"
            ),
            status.alias("trend_status"),
        )
        .orderBy(desc("year"), desc("month"))
    )


def _aggregate_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Pre-aggregate sales by purchase date, so date labels and periods are derived once per day, not per order."""
    daily_sales = (
        warehouse.live_orders("purchase_date_key")
        .groupBy("purchase_date_key")
        .agg(*order_sales_measures())
    )
    return daily_sales.withColumn("day", date_from_key("purchase_date_key"))


def _daily_rollup_measures() -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        F.sum("items").alias("items"),
        total("revenue").alias("revenue"),
        ratio("sum(revenue)", "sum(items)").alias("avg_order_value"),
    ]


def _period_struct(period_type: str, label: Column, number: Column) -> Column:
    return struct(
        lit(period_type).alias("period_type"),
        label.alias("period_label"),
        number.alias("period_number"),
    )
