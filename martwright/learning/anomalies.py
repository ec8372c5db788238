"""Anomaly scoring to prioritise orders for manual review."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest

from martwright.functions.dates import days_between, days_late
from martwright.model.facts import HEADER_COLUMNS
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.sources.scratch import materialize

# Numeric order features. Each is transformed with asinh, a log-like scale that preserves zero and sign.
FEATURES = {
    "item_count": "items",
    "item_price": "price / items",
    "item_freight": "freight / items",
    "payment_count": "payments",
    "installments": "installments",
    "payment_gap": "10 * try_divide(paid - owed, greatest(abs(paid), abs(owed)))",
    "approval_time": "days_to_approve",
    "pickup_time": "days_to_pickup",
    "transit_time": "days_in_transit",
    "lateness": "days_late / 7",
}

# Added to the covariance diagonal so that a nearly collinear feature cannot dominate the score.
RIDGE_PENALTY = 0.05


def order_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an ``anomaly_score`` and its top contributing feature (``main_reason``) for each order in either fact.

    The score is the Mahalanobis distance from the mean, so it also catches multivariate outliers, such as
    high freight on a cheap item. Typical orders score about 3.
    Missing features, such as the transit time of an undelivered order, are imputed with the mean.
    """
    orders = materialize(_build_order_features(open_warehouse(spark, source)))
    feature_stats = orders.agg(
        *(F.expr(f"struct(avg({name}), stddev_pop({name}))") for name in FEATURES)
    ).first()
    scaled_df = orders.withColumns(
        {
            name: F.expr(
                f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0)"
                if stddev and stddev > 1e-9
                else "0D"
            )
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        }
    )
    precision_matrix = np.linalg.inv(
        _compute_covariance(scaled_df) + RIDGE_PENALTY * np.eye(len(FEATURES))
    )
    contributions = {
        name: f"{name} * ({' + '.join(f'{float(weight)!r}D * {other}' for weight, other in zip(weights, FEATURES))})"
        for name, weights in zip(FEATURES, precision_matrix)
    }
    top_contributor = greatest(
        *(F.expr(f"struct({name} AS share, '{name}' AS aspect)") for name in FEATURES)
    )
    return scaled_df.withColumns(
        {name: F.expr(expr) for name, expr in contributions.items()}
    ).select(
        "order_id",
        "items_total",
        "payments_total",
        F.expr(f"round(sqrt(greatest({' + '.join(FEATURES)}, 0)), 6) AS anomaly_score"),
        top_contributor.getField("aspect").alias("main_reason"),
    )


def _build_order_features(warehouse: Warehouse) -> DataFrame:
    payments = warehouse.payments.groupBy("order_id").agg(
        count("*").alias("payments"),
        F.max("payment_installments").alias("installments"),
        F.sum("payment_value").alias("payments_total"),
    )
    return (
        warehouse.orders(*HEADER_COLUMNS)
        .join(payments, "order_id", "full")
        .withColumns(
            {
                "owed": F.expr("double(coalesce(revenue, 0))"),
                "paid": F.expr("double(coalesce(payments_total, 0))"),
                "days_to_approve": days_between(
                    "purchase_date_key", "approved_date_key"
                ),
                "days_to_pickup": days_between(
                    "approved_date_key", "carrier_delivered_date_key"
                ),
                "days_in_transit": days_between(
                    "carrier_delivered_date_key", "customer_delivered_date_key"
                ),
                "days_late": days_late(),
            }
        )
        .selectExpr(
            "order_id",
            "revenue AS items_total",
            "payments_total",
            *(f"asinh({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )


def _compute_covariance(scaled_df: DataFrame) -> np.ndarray:
    feature_pairs = list(combinations_with_replacement(enumerate(FEATURES), 2))
    values = scaled_df.selectExpr(
        *(f"coalesce(avg({x} * {y}), 0)" for (_, x), (_, y) in feature_pairs)
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for ((i, _), (j, _)), value in zip(feature_pairs, values):
        covariance[i, j] = covariance[j, i] = value
    return covariance
