"""Grade document quality with ordinal regression on hashed text features.

Each text gets a single linear score from its features. Ordered thresholds divide the score range into grades:
``P(grade > k) = sigmoid(score - threshold[k])``. This is the cumulative-link model (McCullagh, 1980). All
grades share the weights, so the tail probabilities never cross and one model supports any quality cutoff.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, struct

from martwright.llm.frames import bounded_sample, select_id_and_text, text_or_empty
from martwright.llm.linear import SparseMatrix, minimise, sigmoid
from martwright.llm.words import (
    hash_strings,
    iter_slice_bounds,
    split_on_whitespace,
    iter_text_slices,
)

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
PUNCTUATION = ".,;:!?\"'()[]"
# A word shape collapses each run of uppercase letters, other letters or digits to a single symbol.
WORD_SHAPE_SYMBOLS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"\pN+": "0"}
# A fixed-length prefix approximates the stem, so rare inflections of a word share a feature in any language.
STEM_LENGTH = 4
# Added to the word count when computing term frequencies, so that no single word dominates a short text.
SMOOTHING_WORDS = 30
# A feature is selected only if the likelihood-ratio (G) statistic of its presence by grade exceeds this value.
MIN_G_STATISTIC = 10
# Added to the likelihood of every rating to limit the influence of mislabelled examples on the weights.
RATING_NOISE = 0.01

GRADES_SCHEMA = "expected_grade double, tail_probability double"
MODEL_SCHEMA = "grades array<long>, thresholds array<double>, weights array<double>"


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, thresholds between adjacent grades, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        scores = [
            extract_text_features(texts[start:end]).times(self.weights)
            for start, end in iter_slice_bounds(texts)
        ]
        tail_probs = sigmoid(
            np.concatenate(scores)[:, None] - _pad_with_infinity(self.thresholds)
        )
        return tail_probs[:, :-1] - tail_probs[:, 1:]

    def save(self, spark: SparkSession, location: str) -> None:
        row = (self.grades.tolist(), self.thresholds.tolist(), self.weights.tolist())
        spark.createDataFrame([row], MODEL_SCHEMA).write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "QualityModel":
        return cls(
            *map(np.array, spark.read.schema(MODEL_SCHEMA).parquet(location).first())
        )


def fit_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on the rows of ``docs_df`` (doc_id, text) labelled in ``ratings_df`` (doc_id, integer grade).

    Training uses a seeded sample of at most ``max_examples`` ratings, whose features are collected to the driver.
    Ratings with nulls or no matching document are ignored, duplicate rows count once, and a document with several
    grades yields one example per grade. With only one distinct grade, the model always predicts it; with none, the
    model has no grades and abstains. ``penalty`` is the strength of the smoothed L1 regularisation on the weights.
    """
    labels_df = ratings_df.select(
        col("doc_id").cast("long"), col("grade").cast("long")
    ).dropna()
    texts_df = select_id_and_text(docs_df)
    matched_df = labels_df.join(
        texts_df.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sample_df = bounded_sample(matched_df, max_examples, seed, "doc_id", "grade")
    schema = "doc_id long, grade long, features array<int>, values array<float>"
    examples_df = texts_df.join(broadcast(sample_df), "doc_id").mapInArrow(
        _featurise_batches, schema
    )
    # Deduplicate deterministically when different texts share an id.
    training_df = examples_df.groupBy("doc_id", "grade").agg(
        F.max(struct("features", "values")).alias("example")
    )
    return _fit(
        training_df.orderBy("doc_id", "grade").select("grade", "example.*").toArrow(),
        penalty,
    )


def grade_documents(
    docs_df: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    The tail probability is ``P(grade >= min_grade)``, and a document is kept if it is at least
    ``min_probability``. Blank text gets null predictions and is not kept. A model without grades predicts nulls
    and keeps all non-blank text. Each row is graded independently on its full text, including rows with null or
    duplicate ids.
    """
    graded_df = select_id_and_text(docs_df).withColumn(
        "graded", _predict_grades(docs_df.sparkSession, model, min_grade)
    )
    return graded_df.select(
        "doc_id",
        "graded.*",
        _passes_quality_filter(col("graded"), min_probability).alias("kept"),
    )


def select_by_quality(
    docs_df: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`grade_documents` keeps, preserving all columns. Requires no shuffle."""
    return docs_df.filter(
        _passes_quality_filter(
            _predict_grades(docs_df.sparkSession, model, min_grade), min_probability
        )
    )


def extract_text_features(texts: pa.Array) -> SparseMatrix:
    """Extract hashed features for words, stems, word shapes and consecutive repeats.

    Each value is the square root of the feature's smoothed relative frequency in the text.
    """
    words = split_on_whitespace(texts)
    shapes = words.spellings
    for pattern, symbol in WORD_SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    normalised = pc.utf8_trim(pc.utf8_lower(words.spellings), PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalised, 0, STEM_LENGTH)
    # Each feature type uses different hash bits, so a short word and its identical stem remain separate features.
    vocab_hashes = [
        _hash_tokens(tokens) >> np.uint64(i * FEATURE_BITS)
        for i, tokens in enumerate((normalised, stems, shapes))
    ]
    rows = words.owners() << FEATURE_BITS
    flat_indices = [
        rows | (hashes % NUM_FEATURES).astype(np.int64)[words.codes]
        for hashes in vocab_hashes
    ]
    # Feature 0 counts words that repeat the previous word.
    flat_indices.append(rows[1:][flat_indices[0][1:] == flat_indices[0][:-1]])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    frequencies = counts / (np.diff(words.bounds) + SMOOTHING_WORDS)[rows]
    return SparseMatrix(
        len(words), rows, flat_indices % NUM_FEATURES, np.sqrt(frequencies)
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    encoded = tokens.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def _predict_grades(spark: SparkSession, model: QualityModel, min_grade: int) -> Column:
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(GRADES_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        probs = local_model.probabilities(texts)[:, : len(local_model.grades)]
        columns = [
            probs @ local_model.grades,
            probs[:, local_model.grades >= min_grade].sum(axis=1),
        ]
        is_blank = pc.binary_length(pc.ascii_ltrim_whitespace(texts)).to_numpy() == 0
        null_mask = is_blank | (len(local_model.grades) == 0)
        return pa.StructArray.from_arrays(
            [pa.array(column, mask=null_mask) for column in columns],
            ["expected_grade", "tail_probability"],
        )

    return predict(text_or_empty("text"))


def _passes_quality_filter(prediction: Column, min_probability: float) -> Column:
    return coalesce(
        prediction["tail_probability"] >= min_probability,
        text_or_empty("text").rlike(r"\S"),
    )


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        matrix = extract_text_features(batch["text"])
        offsets = np.searchsorted(matrix.rows, np.arange(matrix.height + 1)).astype(
            np.int32
        )
        features = pa.ListArray.from_arrays(offsets, matrix.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, matrix.values.astype(np.float32))
        yield batch.select(["doc_id", "grade"]).append_column(
            "features", features
        ).append_column("values", values)


def _fit(examples: pa.Table, penalty: float) -> QualityModel:
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(NUM_FEATURES)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        feature_mask = _select_features(examples, labels)
        matrix = _build_design_matrix(examples, feature_mask)
        weights[feature_mask], thresholds = _fit_cumulative_link(
            matrix, int(feature_mask.sum()), labels, penalty
        )
    return QualityModel(grades, thresholds, weights)


def _select_features(examples: pa.Table, labels: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the features whose G statistic exceeds ``MIN_G_STATISTIC``."""
    presence_counts = np.zeros((labels.max() + 1, NUM_FEATURES), np.int32)
    for label, feature_ids in zip(labels, _iter_arrays(examples["features"])):
        presence_counts[label, feature_ids] += 1
    chunks = np.array_split(presence_counts, 64, axis=1)
    return np.concatenate(
        [
            _compute_g_statistic(chunk, np.bincount(labels)) > MIN_G_STATISTIC
            for chunk in chunks
        ]
    )


def _build_design_matrix(examples: pa.Table, feature_mask: np.ndarray) -> SparseMatrix:
    """Build the sparse matrix of selected features, filling it row by row to avoid an extra copy in memory."""
    sizes = [
        feature_mask[feature_ids].sum()
        for feature_ids in _iter_arrays(examples["features"])
    ]
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    column_map = np.cumsum(feature_mask, dtype=np.int32) - 1
    columns = np.empty(len(rows), np.int32)
    values = np.empty(len(rows), np.float32)
    spans = starmap(slice, pairwise([0, *np.cumsum(sizes)]))
    for span, feature_ids, row_values in zip(
        spans, _iter_arrays(examples["features"]), _iter_arrays(examples["values"])
    ):
        is_selected = feature_mask[feature_ids]
        columns[span], values[span] = (
            column_map[feature_ids[is_selected]],
            row_values[is_selected],
        )
    return SparseMatrix(len(sizes), rows, columns, values)


def _iter_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (row.values.to_numpy() for row in column)


def _compute_g_statistic(
    presence_counts: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Compute the G statistic of each feature's presence-by-grade contingency table."""
    observed = np.stack([presence_counts, label_counts[:, None] - presence_counts])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (label_counts / label_counts.sum())[:, None]
    )
    return 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )


def _fit_cumulative_link(
    matrix: SparseMatrix, num_features: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Gaps between thresholds are fitted in log space to keep the thresholds ordered. Each parameter is
    preconditioned by its approximate curvature; otherwise rare features would take thousands of iterations
    to converge.
    """
    sum_squares = replace(matrix, values=matrix.values**2).transposed_times(
        np.ones(matrix.height), num_features
    )
    curvatures = (sum_squares + penalty, [len(labels) / 10])
    scales = 1 / np.sqrt(
        np.concatenate([*curvatures, np.full(labels.max() - 1, len(labels))])
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params * scales, [num_features, num_features + 1]
        )
        return weights, np.append(first_threshold, np.exp(log_gaps.clip(max=50)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(params)
        scores = matrix.times(weights)
        thresholds = _pad_with_infinity(np.cumsum(gaps))
        p_at_least = sigmoid(scores - thresholds[labels])
        p_above = sigmoid(scores - thresholds[labels + 1])
        likelihood = p_at_least - p_above + RATING_NOISE
        lower_grad = p_at_least * (1 - p_at_least) / likelihood
        upper_grad = p_above * (1 - p_above) / likelihood
        smooth_abs = np.sqrt(weights**2 + 0.25)
        weight_grad = (
            matrix.transposed_times(upper_grad - lower_grad, num_features)
            + penalty * weights / smooth_abs
        )
        threshold_grad = (
            np.bincount(labels, lower_grad)[1:] - np.bincount(labels, upper_grad)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, gaps[1:])
        return (
            penalty * (smooth_abs - 0.5).sum() - np.log(likelihood).sum(),
            np.append(weight_grad, gap_grad) * scales,
        )

    weights, gaps = unpack(
        minimise(objective, np.zeros(num_features + labels.max()), iterations=120)
    )
    return weights, np.cumsum(gaps)


def _pad_with_infinity(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
