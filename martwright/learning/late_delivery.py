"""Classifier that predicts at purchase time whether an order will miss its estimated delivery date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, log1p, when

from martwright.analytics.logistics import with_route
from martwright.functions.dates import days_between
from martwright.learning.training import (
    DEFAULT_CUTOFF,
    TAIL_SHARE,
    evaluate_classifier,
    fit_classifier,
    load_model,
    predict,
    save_model,
)
from martwright.model.facts import ORDER_COLUMNS
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.operators.joins import lookup
from martwright.reports.measures import filter_dated_rows
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore, open_target

MODEL_NAME = "late_delivery_model"
SELLER_HANDLING_TABLE = "late_delivery_seller_handling"

FEATURES = (
    "promised_days",
    "distance_km",
    "crosses_states",
    "handling_days",
    "sellers",
)
TERMS = (
    "log1p(greatest({promised_days}, 0))",
    "{distance_km}",
    "log1p({distance_km})",
    "{crosses_states}",
    "log1p({handling_days})",
    "log({sellers})",
)

# Smooth each seller's handling time towards a prior, so that one slow parcel does not skew a new seller's mean.
PRIOR_PARCELS = 3
PRIOR_HANDLING_DAYS = 3


def late_delivery_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    tail_share: float = TAIL_SHARE,
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score delivered orders purchased on or after it.

    An order is late if any parcel is, so features include the promised lead time, the longest route and the
    slowest seller's historical handling time. Writes the model, the scores and ``late_delivery_quality``.
    Features are clipped (winsorised) by ``tail_share`` at each tail; 0 disables clipping.
    """
    warehouse = open_warehouse(spark, source)
    store = open_target(spark, target, MODEL_NAME)
    is_train = expr(
        f"greatest(purchase_date_key, customer_delivered_date_key) < {cutoff:%Y%m%d}"
    )
    delivered_items = warehouse.items.filter("customer_delivered_date_key IS NOT NULL")
    parcels = materialize(_build_parcels(delivered_items))

    # On a log scale every slow parcel counts, but an outlier such as a mistyped year cannot dominate a seller's mean.
    # Handling time is null if the pickup date precedes the purchase date.
    log_handling_days = log1p(
        days_between("purchase_date_key", "carrier_delivered_date_key")
    ).cast("decimal(8,6)")
    parcels = parcels.withColumn("own_log_days", when(is_train, log_handling_days))
    seller_stats = parcels.groupBy("seller_key").agg(
        F.sum("own_log_days").alias("log_days"), count("own_log_days").alias("parcels")
    )
    seller_stats = store.write(
        SELLER_HANDLING_TABLE,
        seller_stats.withColumn(
            "usual_days", _geometric_mean_days("log_days", "parcels")
        ),
    )
    features_df = materialize(_build_order_features(warehouse, parcels, seller_stats))

    train_df = features_df.filter(is_train).withColumn(
        "label", expr("double(was_late)")
    )
    model = fit_classifier(train_df, FEATURES, TERMS, tail_share)
    save_model(store, MODEL_NAME, model)
    predictions = predict(
        model,
        features_df.filter(f"purchase_date_key >= {cutoff:%Y%m%d}"),
        "late_probability",
    )
    scores = store.write(
        "late_delivery_scores",
        predictions.select("order_id", "was_late", "late_probability"),
    )
    store.write(
        "late_delivery_quality",
        evaluate_classifier(scores, "was_late", "late_probability"),
    )
    store.publish()
    return scores


def score_open_orders(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Compute ``late_probability`` for undelivered, non-cancelled orders using the saved model."""
    parcels = _build_parcels(
        warehouse.live_items.filter("customer_delivered_date_key IS NULL")
    )
    orders = _build_order_features(
        warehouse,
        parcels.withColumn("own_log_days", lit(None)),
        store.read(SELLER_HANDLING_TABLE),
    )
    return predict(load_model(store, MODEL_NAME), orders, "late_probability").select(
        "order_id", "late_probability"
    )


def _build_parcels(items: DataFrame) -> DataFrame:
    """Return one row per order and seller, for orders with both a purchase date and an estimated delivery date."""
    dated_items = filter_dated_rows(items).filter(
        "estimated_delivery_date_key IS NOT NULL"
    )
    return dated_items.select(*ORDER_COLUMNS, "seller_key").distinct()


def _geometric_mean_days(log_sum: str, parcel_count: str) -> Column:
    """Return the smoothed geometric mean of a seller's handling times from the sum of their ``log1p`` values."""
    prior = f"{PRIOR_PARCELS} * log1p({PRIOR_HANDLING_DAYS})"
    return expr(
        f"expm1((coalesce({log_sum}, 0) + {prior}) / (coalesce({parcel_count}, 0) + {PRIOR_PARCELS}))"
    )


def _build_order_features(
    warehouse: Warehouse, parcels: DataFrame, seller_stats: DataFrame
) -> DataFrame:
    """Build order features, leaving each parcel's ``own_log_days`` out of its seller's mean to avoid target leakage."""
    handling_days = _geometric_mean_days(
        "log_days - coalesce(own_log_days, 0)",
        "parcels - int(own_log_days IS NOT NULL)",
    )
    return (
        with_route(
            warehouse, lookup(parcels, seller_stats, "seller_key", "left"), how="left"
        )
        .groupBy(
            "order_id",
            "purchase_date_key",
            "estimated_delivery_date_key",
            "customer_delivered_date_key",
        )
        .agg(
            F.max("distance_km").alias("distance_km"),
            expr("max(int(seller_state != customer_state)) AS crosses_states"),
            F.max(handling_days).alias("handling_days"),
            count("*").alias("sellers"),
            days_between("purchase_date_key", "estimated_delivery_date_key").alias(
                "promised_days"
            ),
            expr(
                "customer_delivered_date_key > estimated_delivery_date_key AS was_late"
            ),
        )
    )
