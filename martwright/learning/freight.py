"""Regression model for an item's freight cost."""

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from martwright.analytics.logistics import with_route
from martwright.learning.training import (
    DEFAULT_CUTOFF,
    TAIL_SHARE,
    fit_regression,
    load_model,
    predict,
    save_model,
    compute_clip_ranges,
)
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.reports.measures import filter_dated_rows
from martwright.schemas import DIM_PRODUCTS
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore, open_target

MODEL_NAME = "freight_cost_model"

# Volumetric weight divisor: carriers bill bulky parcels at one kilogram per this many cubic centimetres.
CUBIC_CM_PER_KG = 6000

FEATURES = ("weight_kg", "bulk_kg", "distance_km", "crosses_states", "price")
# The regression terms mirror carrier pricing: weight, distance and their interactions.
TERMS = (
    "{weight_kg}",
    "{bulk_kg}",
    "greatest({weight_kg}, {bulk_kg})",
    "{distance_km}",
    "sqrt({distance_km})",
    "{weight_kg} * {distance_km}",
    "greatest({weight_kg}, {bulk_kg}) * {distance_km}",
    "{crosses_states}",
    "{price}",
)


def freight_cost_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    tail_share: float = TAIL_SHARE,
) -> DataFrame:
    """Train on items purchased before ``cutoff`` and predict freight for items purchased on or after it.

    Writes the model, the predictions and ``freight_cost_quality``, which compares the error with a median-freight
    baseline. Features and training labels are clipped (winsorised) by ``tail_share`` at each tail, so the
    heaviest parcels are all treated as the same weight; 0 disables clipping.
    """
    warehouse = open_warehouse(spark, source)
    store = open_target(spark, target, MODEL_NAME)
    features_df = materialize(
        _build_item_features(warehouse, filter_dated_rows(warehouse.items))
    )
    is_train = expr(f"purchase_date_key < {cutoff:%Y%m%d}")

    # Clip the label, because a single mistyped amount would skew a least-squares fit.
    history_df = features_df.filter(is_train)
    (clip_range,) = compute_clip_ranges(history_df, ["freight_value"], tail_share)
    train_df = history_df.withColumn("label", expr(clip_range.bound("freight_value")))
    model = fit_regression(train_df, FEATURES, TERMS, tail_share)
    save_model(store, MODEL_NAME, model)

    predictions = store.write(
        "freight_cost_predictions",
        _predict_freight(model, features_df.filter(~is_train)),
    )
    metrics = predictions.agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("freight_value") - col("predicted_freight"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("freight_value") - clip_range.median)).alias("baseline_error"),
    )
    store.write("freight_cost_quality", metrics)
    store.publish()
    return predictions


def predict_item_freight(
    warehouse: Warehouse, store: TableStore, items: DataFrame
) -> DataFrame:
    """Compute ``predicted_freight`` for the given item fact rows using the saved model."""
    return _predict_freight(
        load_model(store, MODEL_NAME), _build_item_features(warehouse, items)
    )


def _predict_freight(model: SQLTransformer, features_df: DataFrame) -> DataFrame:
    return predict(model, features_df, "tariff").selectExpr(
        "order_id",
        "order_item_id",
        "freight_value",
        "greatest(tariff, 0D) AS predicted_freight",
    )


def _build_item_features(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    size_cols = (
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    return with_route(
        warehouse,
        warehouse.describe(items, DIM_PRODUCTS, *size_cols, how="left"),
        how="left",
    ).selectExpr(
        "order_id",
        "order_item_id",
        "purchase_date_key",
        "freight_value",
        "price",
        "distance_km",
        "product_weight_g / 1000 AS weight_kg",
        f"double(product_length_cm) * product_height_cm * product_width_cm / {CUBIC_CM_PER_KG} AS bulk_kg",
        "int(seller_state != customer_state) AS crosses_states",
    )
