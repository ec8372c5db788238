"""Period-over-period sales comparison."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.functions.money import coalesce_zero, percent
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.facts import item_aggregations
from martwright.model.warehouse import CANCELLED, open_warehouse
from martwright.schemas import DIM_CUSTOMERS, DIM_PRODUCTS

SEGMENTS_EXPR = f"""stack(
    4, 'total', NULL, 'category', {CATEGORY_COLUMN}, 'seller', seller_key, 'customer_state', customer_state
) AS (segment_type, segment_id)"""


def period_sales_comparison(
    spark: SparkSession,
    source: str,
    first_day: date = date(2018, 7, 16),
    last_day: date = date(2018, 10, 14),
    cancelled: Sequence[str] = CANCELLED,
) -> DataFrame:
    """Compare non-cancelled sales with the prior period of equal length, in total and by category, seller and state.

    Items with an unknown category, seller or state form a null segment, so each segment type sums to the
    total. A stored fact table is scanned once, and only for the months covering the two periods.
    """
    if last_day < first_day:
        raise ValueError(f"The period ends on {last_day}, before it starts.")
    prior_first_day = first_day - (last_day - first_day + timedelta(1))
    warehouse = open_warehouse(spark, source, cancelled, prior_first_day, last_day)
    items = warehouse.describe(
        warehouse.live_items, DIM_PRODUCTS, CATEGORY_COLUMN, how="left"
    )
    measures = []
    for prefix, period_filter in (("", "is_current"), ("prior_", "NOT is_current")):
        measures += [
            expr(f"count_if({period_filter}) AS {prefix}orders"),
            expr(f"sum(if({period_filter}, items, 0)) AS {prefix}items"),
            coalesce_zero(f"sum(revenue) FILTER (WHERE {period_filter})").alias(
                f"{prefix}revenue"
            ),
        ]
    return (
        warehouse.describe(items, DIM_CUSTOMERS, "customer_state", how="left")
        .selectExpr(
            "*", f"purchase_date_key >= {first_day:%Y%m%d} AS is_current", SEGMENTS_EXPR
        )
        .groupBy("segment_type", "segment_id", "order_id", "is_current")
        .agg(*item_aggregations())
        .groupBy("segment_type", "segment_id")
        .agg(*measures)
        .withColumn(
            "revenue_pct_change", percent("revenue - prior_revenue", "prior_revenue")
        )
    )
