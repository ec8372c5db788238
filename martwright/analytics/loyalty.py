"""Customer loyalty analytics: cohort retention, time to second purchase and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    lead,
    lit,
    months_between,
    product,
    row_number,
    when,
)

from martwright.functions.dates import date_from_key
from martwright.functions.money import percent, total
from martwright.model.warehouse import Source, open_warehouse
from martwright.operators.ordering import add_running_totals
from martwright.reports.customers import DEFAULT_AS_OF
from martwright.reports.measures import (
    filter_dated_rows,
    order_sales_measures,
    purchase_month,
)
from martwright.schemas import DIM_CUSTOMERS, TOTAL
from martwright.sources.scratch import materialize

SCORE_LEVELS = 5

# Maps each score column to its measure. Recency is negated so that higher is always better.
RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts of unique customers, grouped by first purchase month.

    A unique customer may have several accounts. Both windows run over monthly aggregates, not individual orders.
    """
    warehouse = open_warehouse(spark, source)
    orders = filter_dated_rows(
        warehouse.live_orders("customer_key", "purchase_date_key")
    )
    monthly_account_sales = orders.groupBy("customer_key", purchase_month()).agg(
        *order_sales_measures()
    )
    first_month = F.min("month_start").over(Window.partitionBy("customer_unique_id"))
    cohort_size = first("active_persons").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        warehouse.describe(monthly_account_sales, DIM_CUSTOMERS, "customer_unique_id")
        .filter("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", "month_start")
        .agg(total("revenue").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            months_between("month_start", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_persons"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_persons",
            percent("active_persons", "cohort_size").alias("retention_pct"),
            "revenue",
        )
    )


def time_to_second_purchase(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the share of customers who buy again within each number of ``days`` after their first purchase.

    Uses the Kaplan-Meier estimator, right-censoring customers with no second purchase at ``as_of``. A simple
    ratio would count recent customers as churned even though they have had little time to return.
    """
    purchase_days = (
        filter_dated_rows(
            open_warehouse(spark, source).live_orders(
                "customer_key", "purchase_date_key"
            )
        )
        .filter(f"customer_key IS NOT NULL AND purchase_date_key <= {as_of:%Y%m%d}")
        .select("customer_key", date_from_key("purchase_date_key").alias("day"))
        .distinct()
    )
    by_day = Window.partitionBy("customer_key").orderBy("day")
    duration_counts = (
        purchase_days.withColumns(
            {"visit": row_number().over(by_day), "next_day": lead("day").over(by_day)}
        )
        .filter("visit = 1")
        .groupBy(datediff(coalesce("next_day", lit(as_of)), "day").alias("days"))
        .agg(count("*").alias("ended"), count("next_day").alias("returned"))
    )
    # There is one row per duration in days, so the date range bounds the size of both unpartitioned windows.
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        Window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("ended").over(Window.orderBy(desc("days")))
        )
        .filter("returned > 0")
        .select(
            "days",
            "waiting",
            "returned",
            (1 - survival_probability).alias("returned_share"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5.

    A score increases by one for every full 20% of customers with a strictly worse value, so ties get the same
    score. This needs only four exact quintile boundaries per measure, which avoids ranking individual customers.
    """
    customers = materialize(
        filter_dated_rows(
            open_warehouse(spark, source).live_orders(
                "customer_key", "purchase_date_key"
            )
        )
        .filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            datediff(lit(as_of), F.max(date_from_key("purchase_date_key"))).alias(
                "recency_days"
            ),
            count("*").alias("frequency"),
            total("revenue").alias("monetary"),
        )
    )
    scores = dict.fromkeys(RFM_MEASURES, lit(1))
    for score, boundary, increment in _compute_quintile_boundaries(customers).collect():
        scores[score] = scores[score] + when(
            F.expr(RFM_MEASURES[score]) > boundary, increment
        ).otherwise(0)
    return customers.withColumns(scores)


def _compute_quintile_boundaries(customers: DataFrame) -> DataFrame:
    """Return the values at which the cumulative customer count reaches a new quintile, at most five per score."""
    measures_sql = ", ".join(
        f"'{score}', CAST({expr} AS {TOTAL})" for score, expr in RFM_MEASURES.items()
    )
    values = customers.selectExpr(
        f"stack({len(RFM_MEASURES)}, {measures_sql}) AS (score, value)"
    )
    histogram = values.groupBy("score", "value").count()
    customer_count = max(customers.count(), 1)
    increment_sql = f"int({SCORE_LEVELS} * up_to div {customer_count} - {SCORE_LEVELS} * (up_to - count) div {customer_count})"
    return (
        add_running_totals(
            histogram, ["value"], {"up_to": col("count")}, within=["score"]
        )
        .selectExpr("score", "value", f"{increment_sql} AS fifths")
        .filter("fifths > 0")
    )
