"""Top-down forecasting of weekly unit sales per category.

Most categories sell too little to separate their trend from noise, so total marketplace demand is
forecast first and then allocated by each category's recent share of sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
    try_divide,
)

from martwright.functions.dates import date_from_key
from martwright.model.dimensions import CATEGORY_COLUMN
from martwright.model.warehouse import Source, open_warehouse
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import DIM_PRODUCTS
from martwright.sources.scratch import materialize
from martwright.sources.store import open_target

DEFAULT_FIRST_MONDAY = date(2018, 8, 20)
WEEKS_PER_YEAR = 52
TREND_HALF_LIFE_WEEKS = 39
SHARE_HALF_LIFE_WEEKS = 13

# The same week last year counts as a seasonal peak if it exceeded the trend by this factor and by this many
# standard deviations of Poisson noise.
PEAK_FACTOR = 1.2
PEAK_DEVIATIONS = 6


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_monday: date = DEFAULT_FIRST_MONDAY,
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly units per category starting at ``first_monday``, alongside actual units sold.

    Also writes ``category_demand_quality``, which compares the error with a naive baseline repeating the last week.
    """
    warehouse = open_warehouse(spark, source)
    store = open_target(spark, target, "forecast")
    week = (
        floor(datediff(date_from_key("purchase_date_key"), lit(first_monday)) / 7)
        .cast("int")
        .alias("week")
    )
    items = warehouse.describe(
        filter_dated_rows(warehouse.live_items), DIM_PRODUCTS, CATEGORY_COLUMN
    )
    weekly_df = materialize(
        items.groupBy(CATEGORY_COLUMN, week).agg(count("*").alias("units"))
    )
    history_df = weekly_df.filter("week < 0")

    # Safe to collect: one row per week, regardless of sales volume.
    weekly_totals = dict(history_df.groupBy("week").agg(F.sum("units")).collect())
    total_forecast = lit(forecast_total(weekly_totals, weeks))
    weighted_total = sum(
        units * 2 ** (week / SHARE_HALF_LIFE_WEEKS)
        for week, units in weekly_totals.items()
    )
    share = try_divide(
        expr(f"sum(units * pow(2, week / {SHARE_HALF_LIFE_WEEKS}))"),
        lit(weighted_total),
    )
    comparison_df = (
        history_df.groupBy(CATEGORY_COLUMN)
        .agg(share.alias("share"), expr("sum(if(week = -1, units, 0)) AS last_week"))
        .select("*", posexplode(total_forecast).alias("week", "outlook"))
        .join(weekly_df, [CATEGORY_COLUMN, "week"], "left")
        .select(
            CATEGORY_COLUMN,
            date_add(lit(first_monday), col("week") * 7).alias("week_start"),
            coalesce("units", lit(0)).alias("actual_units"),
            (col("share") * col("outlook")).alias("forecast_units"),
            "last_week",
        )
    )
    forecast = store.write("category_demand_forecast", comparison_df.drop("last_week"))
    metrics = comparison_df.selectExpr(
        "sum(actual_units) AS held_out_units",
        "sum(abs(actual_units - forecast_units)) AS absolute_error",
        "sum(abs(actual_units - last_week)) AS baseline_error",
    )
    store.write("category_demand_quality", metrics)
    store.publish()
    return forecast


def forecast_total(weekly_totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total units for weeks 0 to ``horizon - 1`` as a linear trend scaled by last year's seasonal peaks.

    Weeks with no sales are treated as outages rather than zero demand, so they are absent from ``weekly_totals``.
    """
    trend = _fit_median_trend(weekly_totals)
    forecast = []
    for week in range(horizon):
        expected = trend(week - WEEKS_PER_YEAR)
        actual = weekly_totals.get(week - WEEKS_PER_YEAR, 0)
        is_peak = expected >= 1 and actual > max(
            PEAK_FACTOR * expected, expected + PEAK_DEVIATIONS * np.sqrt(expected)
        )
        forecast.append(
            float(max(trend(week), 0) * (actual / expected if is_peak else 1))
        )
    return forecast


def _fit_median_trend(weekly_totals: dict[int, int]) -> np.poly1d:
    """Fit a recency-weighted linear trend by least absolute deviations, which is robust to peaks."""
    weeks, units = np.array(sorted(weekly_totals.items()), dtype=float).reshape(-1, 2).T
    if len(weekly_totals) < 8:
        return np.poly1d([np.median(units) if weekly_totals else 0.0])
    recency_weights = 2 ** ((weeks - weeks[-1]) / TREND_HALF_LIFE_WEEKS)
    residuals = np.ones_like(units)
    for _ in range(50):
        trend = np.poly1d(
            np.polyfit(weeks, units, 1, w=np.sqrt(recency_weights / residuals))
        )
        residuals = np.maximum(np.abs(units - trend(weeks)), np.sqrt(units))
    return trend
