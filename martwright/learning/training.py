"""Training, persistence and evaluation of the supervised models.

MLlib fits the coefficients. The model is then exported as a single SQL expression in a ``SQLTransformer``,
so scoring runs inside whole-stage code generation and the saved model is human-readable.
"""

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, when

from martwright.sources.store import TableStore

# Models are trained on data known before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2018, 6, 1)

REGULARISATION = 1e-4

# By default, the top and bottom 0.1% of each feature are clipped, in both training and scoring.
TAIL_SHARE = 0.001
# A value is an outlier if it lies outside the 5th-95th percentile range by this many times the range's width.
OUTLIER_SPREAD_FACTOR = 10


class ClipRange(NamedTuple):
    low: float
    median: float
    high: float

    def bound(self, column: str) -> str:
        """Return SQL that clips a column to this range and imputes nulls with the median."""
        imputed = f"coalesce(double({column}), {self.median!r}D)"
        return (
            imputed
            if math.isinf(self.high)
            else f"least(greatest({imputed}, {self.low!r}D), {self.high!r}D)"
        )


def compute_clip_ranges(
    df: DataFrame, columns: Sequence[str], tail_share: float
) -> list[ClipRange]:
    """Compute each column's clip range, excluding ``tail_share`` at each end and any extreme outliers.

    With a share of 0, the range is unbounded.

    Values are first quantised to a logarithmic grid with steps of 1%. The aggregate then keeps only a few
    thousand counters, and unlike a sketch it gives the same result regardless of partitioning.
    """
    percentages = f"array({tail_share}, 0.05, 0.5, 0.95, {1 - tail_share})"
    percentile_exprs = (
        f"percentile(int(rint(100 * asinh({name}))), {percentages})" for name in columns
    )
    ranges = []
    for quantiles in df.selectExpr(*percentile_exprs).first():
        lower_tail, p05, median, p95, upper_tail = (
            math.sinh(quantile / 100) for quantile in quantiles or [0] * 5
        )
        margin = OUTLIER_SPREAD_FACTOR * (p95 - p05)
        bounds = (
            (max(lower_tail, p05 - margin), min(upper_tail, p95 + margin))
            if tail_share
            else (-math.inf, math.inf)
        )
        ranges.append(ClipRange(bounds[0], median, bounds[1]))
    return ranges


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    terms: Sequence[str],
    tail_share: float,
) -> SQLTransformer:
    """Fit a logistic regression of the 0/1 ``label`` on ``terms``, SQL templates with ``features`` in braces."""
    estimator = LogisticRegression(regParam=REGULARISATION, tol=1e-4)
    return _fit(
        estimator, "1 / (1 + exp(-({})))", train_df, features, terms, tail_share
    )


def fit_regression(
    train_df: DataFrame,
    features: Sequence[str],
    terms: Sequence[str],
    tail_share: float,
) -> SQLTransformer:
    """Fit a linear regression of ``label`` on ``terms``, solved in one pass over the training data."""
    estimator = LinearRegression(regParam=REGULARISATION, solver="normal")
    return _fit(estimator, "{}", train_df, features, terms, tail_share)


def predict(model: SQLTransformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add a classifier's probability, or a regression's predicted value, as ``output_col``."""
    return model.transform(df).withColumnRenamed("prediction", output_col)


def save_model(store: TableStore, name: str, model: SQLTransformer) -> None:
    """Save a model alongside the tables. It becomes the current version when the store is published."""
    folder = f"{name}/{store.new_folder()}"
    model.write().save(store.root / folder)
    store.notes[name] = folder


def load_model(store: TableStore, name: str) -> SQLTransformer:
    """Load the current version of the named model."""
    return SQLTransformer.load(store.root / store.notes[name])


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics for holdout predictions. ROC AUC is null unless both classes are present."""
    labels_and_scores = predictions.selectExpr(
        f"double({label_col}) AS label", f"{probability_col} AS score"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        labels_and_scores
    )
    return labels_and_scores.agg(
        count("*").alias("held_out_rows"),
        avg("label").alias("actual_rate"),
        avg("score").alias("predicted_rate"),
        expr("avg(pow(score - label, 2)) AS brier_score"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def _fit(
    estimator: Estimator,
    inverse_link: str,
    train_df: DataFrame,
    features: Sequence[str],
    terms: Sequence[str],
    tail_share: float,
) -> SQLTransformer:
    """Fit a model with null imputation and outlier clipping built in, so any row can be scored.

    Returns a constant model if there are fewer than two distinct labels.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return _build_sql_model(f"double({min_label or 0})")

    clipped_exprs = {
        name: clip_range.bound(name)
        for name, clip_range in zip(
            features, compute_clip_ranges(train_df, features, tail_share)
        )
    }
    term_exprs = {
        f"term_{i}": term.format(**clipped_exprs) for i, term in enumerate(terms)
    }
    terms_df = train_df.selectExpr(
        "label", *(f"{term} AS {name}" for name, term in term_exprs.items())
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(term_exprs), outputCol="features").transform(
            terms_df
        )
    )
    # Low-order digits depend on summation order, so round the coefficients to keep scores reproducible across refits.
    weighted_terms = (
        f"{weight:.6e}D * ({term})"
        for weight, term in zip(model.coefficients.toArray(), term_exprs.values())
    )
    return _build_sql_model(
        inverse_link.format(" + ".join([f"{model.intercept:.6e}D", *weighted_terms]))
    )


def _build_sql_model(formula: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")
