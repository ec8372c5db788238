"""Repeat-purchase prediction: which customers will buy again soon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from martwright.functions.dates import date_from_key
from martwright.learning.training import (
    TAIL_SHARE,
    evaluate_classifier,
    fit_classifier,
    load_model,
    predict,
    save_model,
)
from martwright.model.warehouse import Source, Warehouse, open_warehouse
from martwright.reports.measures import filter_dated_rows
from martwright.sources.scratch import materialize
from martwright.sources.store import TableStore, open_target

MODEL_NAME = "repeat_purchase_model"
DEFAULT_CUTOFF = date(2018, 7, 15)
HORIZON_DAYS = 90

# Aggregates over a customer's earlier orders, where age is the number of days from an order to the cutoff.
FEATURES = {
    "past_orders": "count(*)",
    "idle_days": "min(age)",
    "tenure_days": "max(age)",
    "spend": "sum(revenue)",
    "recent_activity": "sum(exp(-age / 90))",
    "lasting_activity": "sum(exp(-age / 360))",
}
TERMS = tuple(f"log1p(greatest({{{feature}}}, 0))" for feature in FEATURES)


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    tail_share: float = TAIL_SHARE,
) -> DataFrame:
    """Predict whether each customer who bought before ``cutoff`` will buy again in the 90 days from it.

    The model is trained on a snapshot from 90 days earlier, whose labels are fully observed by the cutoff.
    Writes the model, the scores and ``repeat_purchase_quality``. Features are clipped to a range that
    excludes ``tail_share`` of the values at each end; 0 disables clipping.
    """
    store = open_target(spark, target, MODEL_NAME)
    purchases = materialize(_get_purchases(open_warehouse(spark, source)))
    history = purchases.filter(col("day") < cutoff)
    train_df = materialize(
        _build_customer_features(history, cutoff - timedelta(HORIZON_DAYS))
    )
    train_df = train_df.withColumn("label", expr("double(bought_again)"))
    model = fit_classifier(train_df, list(FEATURES), TERMS, tail_share)
    save_model(store, MODEL_NAME, model)

    holdout_df = predict(
        model, _build_customer_features(purchases, cutoff), "repeat_probability"
    )
    holdout_df = holdout_df.select(
        "customer_key", "past_orders", "bought_again", "repeat_probability"
    )
    scores = store.write("repeat_purchase_scores", holdout_df)
    store.write(
        "repeat_purchase_quality",
        evaluate_classifier(scores, "bought_again", "repeat_probability"),
    )
    store.publish()
    return scores


def score_customers(
    warehouse: Warehouse, store: TableStore, as_of_date: date
) -> DataFrame:
    """Return the saved model's ``repeat_probability`` per customer for the 90 days from ``as_of_date``."""
    customer_features = _build_customer_features(_get_purchases(warehouse), as_of_date)
    predictions = predict(
        load_model(store, MODEL_NAME), customer_features, "repeat_probability"
    )
    return predictions.select("customer_key", "repeat_probability")


def _get_purchases(warehouse: Warehouse) -> DataFrame:
    orders = filter_dated_rows(
        warehouse.live_orders("customer_key", "purchase_date_key")
    ).filter("customer_key IS NOT NULL")
    return orders.select(
        "customer_key", date_from_key("purchase_date_key").alias("day"), "revenue"
    )


def _build_customer_features(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Compute each customer's features from orders before ``cutoff``, plus the ``bought_again`` label."""
    return (
        purchases.withColumn("age", datediff(lit(cutoff), "day"))
        .groupBy("customer_key")
        .agg(
            expr(f"bool_or(age <= 0 AND age > -{HORIZON_DAYS}) AS bought_again"),
            *(
                expr(f"{aggregate} FILTER (WHERE age > 0) AS {name}")
                for name, aggregate in FEATURES.items()
            ),
        )
        .filter("past_orders > 0")
    )
