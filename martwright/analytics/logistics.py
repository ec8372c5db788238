"""Logistics analytics: shipping lanes, dispatch compliance, open order backlog and delivery hub placement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    greatest,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from martwright.functions.dates import (
    days_between,
    days_late,
    days_to_deliver,
    date_from_key,
)
from martwright.functions.geo import great_circle_km
from martwright.functions.money import percent, ratio, total
from martwright.functions.parsing import parse_date_key
from martwright.model.facts import build_item_fact
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.clustering import Centroid, k_means
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import DATE_KEYS, DIM_CUSTOMERS, DIM_SELLERS, ITEMS, TOTAL
from martwright.sources.scratch import materialize

LANE_COLUMNS = ("seller_state", "customer_state")


def with_route(warehouse: Warehouse, df: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``seller_state``, ``customer_state`` and the ``distance_km`` between seller and customer."""
    df = warehouse.describe(
        df, DIM_SELLERS, "seller_state", "latitude", "longitude", how=how
    )
    df = df.withColumnsRenamed({"latitude": "seller_lat", "longitude": "seller_lng"})
    df = warehouse.describe(
        df, DIM_CUSTOMERS, "customer_state", "latitude", "longitude", how=how
    )
    coordinates = ("seller_lat", "seller_lng", "latitude", "longitude")
    return df.withColumn("distance_km", great_circle_km(*coordinates)).drop(
        *coordinates
    )


def shipping_lane_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report volume, freight, distance, median delivery time and late rate per seller state and customer state.

    The median is exact. It is computed from a histogram of delivery days, which avoids sorting each lane's items.
    """
    warehouse = open_warehouse(spark, source)
    is_late = F.expr("customer_delivered_date_key > estimated_delivery_date_key")
    histogram = (
        with_route(warehouse, warehouse.live_items)
        .withColumn("days", days_to_deliver())
        .groupBy(*LANE_COLUMNS, "days")
        .agg(
            count("*").alias("items"),
            count("days").alias("timed"),
            total("freight_value").alias("freight"),
            F.sum("distance_km").alias("distance_km"),
            count("distance_km").alias("located"),
            count_if(is_late).alias("late"),
            count(is_late).alias("judged"),
        )
    )
    by_lane = Window.partitionBy(*LANE_COLUMNS)
    is_median_bin = F.expr("lane_timed BETWEEN 2 * (up_to - timed) AND 2 * up_to")
    return (
        histogram.withColumn("up_to", F.sum("timed").over(by_lane.orderBy("days")))
        .withColumn("lane_timed", F.sum("timed").over(by_lane))
        .groupBy(*LANE_COLUMNS)
        .agg(
            F.sum("items").alias("items"),
            total("freight").alias("total_freight"),
            try_divide(F.sum("distance_km"), F.sum("located")).alias("avg_distance_km"),
            avg(when(is_median_bin, col("days"))).alias("median_delivery_days"),
            percent("sum(late)", "sum(judged)").alias("late_pct"),
        )
    )


def seller_dispatch_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Report each seller's live items that were handed to the carrier after their shipping limit date.

    ``late_after_late_dispatch`` counts late deliveries attributable to the seller and not only the carrier.
    The shipping limit is not in the dimensional model, so it is read from the accepted staged items.
    """
    warehouse = open_warehouse(spark, source)
    days_over_limit = days_between("limit_date_key", "carrier_delivered_date_key")
    dispatched_late = col("overrun") > 0
    delivered_late = days_late() > 0
    return (
        build_item_fact(
            warehouse.accepted(ITEMS),
            warehouse.period.select(warehouse.headers).filter(warehouse.is_live),
        )
        .withColumn("limit_date_key", parse_date_key("shipping_limit_date"))
        .dropna(subset=["seller_key", "limit_date_key", "carrier_delivered_date_key"])
        .withColumn("overrun", greatest(days_over_limit, lit(0)))
        .groupBy("seller_key")
        .agg(
            count("*").alias("dispatched_items"),
            count_if(dispatched_late).alias("late_dispatches"),
            percent("count_if(overrun > 0)", "count(*)").alias("late_dispatch_pct"),
            ratio("sum(overrun)", "count_if(overrun > 0)").alias("avg_days_over"),
            count_if(delivered_late).alias("late_deliveries"),
            count_if(delivered_late & dispatched_late).alias(
                "late_after_late_dispatch"
            ),
        )
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count undelivered live orders by stage for every day from the first purchase to the last.

    Each order emits +1 on the day it enters a stage and -1 on delivery, and a running sum of these deltas
    gives the backlog. This avoids exploding each order into one row per open day.
    """
    orders = filter_dated_rows(
        open_warehouse(spark, source).live_orders(*DATE_KEYS)
    ).select(
        "revenue",
        date_from_key("purchase_date_key").alias("bought"),
        date_from_key("carrier_delivered_date_key").alias("picked_up"),
        date_from_key("customer_delivered_date_key").alias("arrived"),
        date_add(date_from_key("estimated_delivery_date_key"), 1).alias("past_due"),
    )
    stages_sql = "stack(3, 'open', bought, 'in_transit', picked_up, 'overdue', past_due) AS (stage, since)"
    stage_events = (
        orders.selectExpr("*", stages_sql)
        .filter("since IS NOT NULL")
        .withColumn("since", greatest("since", "bought"))
        .selectExpr(
            "stage",
            "revenue",
            "stack(2, since, 1, if(arrived < since, since, arrived), -1) AS (day, step)",
        )
        .filter("day IS NOT NULL")
    )
    delta_exprs = {
        "open_orders": "if(stage = 'open', step, 0)",
        "in_transit": "if(stage = 'in_transit', step, 0)",
        "overdue": "if(stage = 'overdue', step, 0)",
        "open_value": "if(stage = 'open', step * revenue, 0)",
    }
    daily_deltas = stage_events.groupBy("day").agg(
        F.expr("max(if(stage = 'open' AND step = 1, day, NULL)) AS purchase_day"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in delta_exprs.items()),
    )
    # These unpartitioned windows are safe because there is at most one row per calendar day.
    by_day = Window.orderBy("day")
    last_purchase = F.max("purchase_day").over(Window.partitionBy())
    running_totals = {name: F.sum(name).over(by_day) for name in delta_exprs}
    return (
        daily_deltas.withColumns(
            {
                **running_totals,
                "until": least(date_sub(lead("day").over(by_day), 1), last_purchase),
            }
        )
        .filter("day <= until")
        .selectExpr(
            "explode(sequence(day, until)) AS full_date",
            "open_orders",
            "open_orders - in_transit AS awaiting_carrier",
            "in_transit",
            "overdue",
            f"CAST(open_value AS {TOTAL}) AS open_value",
        )
    )


def delivery_hub_placement(
    spark: SparkSession, source: Source, hubs: int = 8, iterations: int = 10
) -> DataFrame:
    """Choose hub locations with k-means over customer zip prefixes, weighted by live item count.

    Centroids are initialised at the highest-volume prefixes, so the result is reproducible. Distances are in
    unprojected degrees.
    """
    warehouse = open_warehouse(spark, source)
    demand = warehouse.live_items.groupBy("customer_key").count()
    points = materialize(
        warehouse.describe(
            demand, DIM_CUSTOMERS, "customer_zip_code_prefix", "latitude", "longitude"
        )
        .filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy(
            "customer_zip_code_prefix",
            col("latitude").alias("x"),
            col("longitude").alias("y"),
        )
        .agg(F.sum("count").alias("weight"))
    )
    seed_points = points.orderBy(desc("weight"), "customer_zip_code_prefix").take(hubs)
    centroids = k_means(
        points,
        [Centroid(float(point.x), float(point.y)) for point in seed_points],
        iterations,
    )
    return spark.createDataFrame(
        [(hub_id, *centroid) for hub_id, centroid in enumerate(centroids, 1)],
        "hub_id int, latitude double, longitude double, zip_prefixes bigint, items bigint",
    )
