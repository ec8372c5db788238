"""Licence detection using a paragraph classifier with template verification.

A multinomial logistic regression on binary word n-gram features gives every paragraph a probability for each
licence family and for ``unknown``. It is trained on augmented templates mixed with lines from the corpus, and
calibrated on a holdout set. A prediction is accepted only if the paragraph also contains most of the bigrams of
one of that family's templates.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, get, lit, pmod, split

from martwright.llm.frames import bounded_sample, select_id_and_text
from martwright.llm.licence_templates import (
    SUFFIXES,
    GRANT_PHRASES,
    HARD_NEGATIVES,
    PREFIXES,
    build_licence_templates,
)
from martwright.llm.linear import minimise
from martwright.llm.words import (
    Words,
    hash_strings,
    extract_normalised_words,
    hash_ngrams,
    iter_slice_bounds,
)

UNKNOWN = "unknown"
NGRAM_SIZES = (1, 2, 3)
ARTICLES = ["a", "an", "the"]
EXAMPLES_PER_FAMILY = 200
PENALTY = 0.02
MIN_SIMILARITY = 0.8

FINDINGS = pa.list_(
    pa.struct(
        {
            "line": pa.int64(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
        }
    )
)
FINDINGS_TYPE = (
    "array<struct<line: long, family: string, probability: double, similarity: double>>"
)


class LicenceModel(NamedTuple):
    """Calibrated ``weights`` by class and n-gram. Class 0 is unknown; the others have bigram ``templates``."""

    classes: list[str]
    ngrams: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    templates: list[list[set[int]]]

    def probabilities(self, paragraphs: Words) -> np.ndarray:
        """Return class probabilities, one row per paragraph."""
        features = _find_known_ngrams(paragraphs, self.ngrams)
        return _softmax(
            _compute_logits(features, len(paragraphs), self.weights) + self.biases
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_background_docs: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train on ``templates`` (default: the common families), using background text from ``docs`` as negatives.

    The background is one line from each of up to ``max_background_docs`` documents, excluding lines that match a
    template. The corpus may be empty, since hard negatives are always added.
    """
    templates = templates or build_licence_templates()
    classes = [UNKNOWN, *templates]
    template_bigrams = [
        [],
        *(_hash_bigrams(_tokenize(texts)) for texts in templates.values()),
    ]
    lines = split("text", "\n")
    sample = bounded_sample(
        select_id_and_text(docs), max_background_docs, seed, "doc_id"
    )
    sampled_lines = sorted(
        line
        for (line,) in sample.select(
            get(lines, pmod(F.hash("text"), F.size(lines)))
        ).collect()
    )
    all_templates = [template for family in template_bigrams for template in family]
    similarities = (
        _template_similarity(bigrams, all_templates)
        for bigrams in _hash_bigrams(_tokenize(sampled_lines))
    )
    background_lines = [
        line
        for line, similarity in zip(sampled_lines, similarities)
        if similarity < MIN_SIMILARITY
    ]

    texts, labels = _generate_training_examples(
        list(templates.values()), background_lines, random.Random(seed)
    )
    vocab_words = _tokenize(
        [
            *(text for family in templates.values() for text in family),
            *HARD_NEGATIVES,
            *PREFIXES,
            *SUFFIXES,
        ]
    )
    ngrams = np.unique(
        np.concatenate(
            [hash_ngrams(vocab_words.hashes(), size) for size in NGRAM_SIZES]
        )
    )
    num_holdout = len(texts) // 4
    weights, biases = _fit_softmax(
        _tokenize(texts[num_holdout:]), labels[num_holdout:], ngrams, len(classes)
    )
    holdout_logits = (
        _compute_logits(
            _find_known_ngrams(_tokenize(texts[:num_holdout]), ngrams),
            num_holdout,
            weights,
        )
        + biases
    )
    logit_scale, unknown_shift = _calibrate(holdout_logits, labels[:num_holdout])
    biases = biases * logit_scale + np.eye(len(classes))[0] * unknown_shift
    return LicenceModel(
        classes, ngrams, weights * logit_scale, biases, template_bigrams
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.1,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, most likely licence ``family``, its ``probability``, and all ``findings``.

    A paragraph ends at a line that ends a sentence or has no words. Each finding has the paragraph's first
    ``line`` (1-based), a family scoring at least ``min_probability``, and the ``similarity``: the fraction of the
    closest template's bigrams found in the paragraph. Ties go to the earliest finding. If there are no findings,
    as for null or empty text, the family is ``unknown`` and the probability is null. Every paragraph of every row
    is scored, including rows with null or duplicate ids. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(FINDINGS_TYPE)
    def detect_licences_udf(texts: pa.Array) -> pa.Array:
        local_model = LicenceModel(*broadcast_model.value)
        findings = [[] for _ in range(len(texts))]
        for start, end in iter_slice_bounds(texts):
            for row, *finding in _detect_licences(
                texts[start:end], local_model, min_probability, min_similarity
            ):
                findings[start + row].append(tuple(finding))
        return pa.array(findings, FINDINGS)

    best_finding_expr = "get(filter(findings, finding -> finding.probability = array_max(findings.probability)), 0)"
    return (
        select_id_and_text(docs)
        .select("doc_id", detect_licences_udf("text").alias("findings"))
        .withColumn("best", expr(best_finding_expr))
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("family"),
            "best.probability",
            "findings",
        )
    )


def _detect_licences(
    texts: pa.Array, model: LicenceModel, min_probability: float, min_similarity: float
) -> Iterator[tuple]:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    doc_offsets = doc_lines.offsets.to_numpy()
    words = _tokenize(lines)
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines), -1),
        pa.array(list(".!?")),
    )
    is_boundary = np.append(
        True,
        ends_sentence.to_numpy(zero_copy_only=False) | (np.diff(words.bounds) == 0),
    )
    is_boundary[doc_offsets] = True
    paragraph_starts = np.flatnonzero(is_boundary)
    paragraphs = Words(words.spellings, words.codes, words.bounds[paragraph_starts])

    probabilities = model.probabilities(paragraphs)
    hashes = paragraphs.hashes()
    for paragraph, label in (
        np.argwhere(probabilities[:, 1:] >= min_probability) + [0, 1]
    ).tolist():
        paragraph_hashes = hashes[
            paragraphs.bounds[paragraph] : paragraphs.bounds[paragraph + 1]
        ]
        similarity = _template_similarity(
            set(hash_ngrams(paragraph_hashes, 2).tolist()), model.templates[label]
        )
        if similarity >= min_similarity:
            row = (
                int(
                    np.searchsorted(
                        doc_offsets, paragraph_starts[paragraph], side="right"
                    )
                )
                - 1
            )
            line = int(paragraph_starts[paragraph] - doc_offsets[row]) + 1
            yield row, line, model.classes[label], float(
                probabilities[paragraph, label]
            ), similarity


def _tokenize(texts: pa.Array | Sequence[str]) -> Words:
    """Split texts into normalised words, dropping articles and standardising the spelling of "license"."""
    words = extract_normalised_words(
        texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    )
    spellings = pc.replace_substring(words.spellings, "licenc", "licens")
    spellings = pc.if_else(pc.is_in(spellings, pa.array(ARTICLES)), "", spellings)
    return Words(spellings, words.codes, words.bounds).nonempty()


def _hash_bigrams(words: Words) -> list[set[int]]:
    hashes = words.hashes()
    return [
        set(hash_ngrams(hashes[start:end], 2).tolist())
        for start, end in pairwise(words.bounds.tolist())
    ]


def _template_similarity(bigrams: set[int], templates: list[set[int]]) -> float:
    return max(
        (len(template & bigrams) / len(template) for template in templates if template),
        default=0.0,
    )


def _find_known_ngrams(
    paragraphs: Words, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (paragraph index, n-gram index) pairs of in-vocabulary n-grams as two arrays."""
    hashes = hash_strings(paragraphs.spellings)
    positions = np.flatnonzero(
        np.isin(hash_ngrams(hashes, 1), ngrams)[paragraphs.codes]
    )
    known_hashes = hashes[paragraphs.codes[positions]]
    rows = np.searchsorted(paragraphs.bounds, positions, side="right") - 1
    flat_indices = []
    for size in NGRAM_SIZES:
        ngram_hashes = hash_ngrams(known_hashes, size)
        first = slice(len(ngram_hashes))
        last = slice(size - 1, None)
        columns = np.searchsorted(ngrams, ngram_hashes) % len(ngrams)
        is_match = (
            (ngrams[columns] == ngram_hashes)
            & (positions[last] - positions[first] == size - 1)
            & (rows[last] == rows[first])
        )
        flat_indices.append((rows[first] * len(ngrams) + columns)[is_match])
    return np.divmod(np.unique(np.concatenate(flat_indices)), len(ngrams))


def _compute_logits(
    features: tuple[np.ndarray, np.ndarray], num_rows: int, weights: np.ndarray
) -> np.ndarray:
    rows, columns = features
    return np.column_stack(
        [
            np.bincount(rows, class_weights[columns], num_rows)
            for class_weights in weights
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    probabilities = _softmax(logits)
    one_hot = np.eye(logits.shape[1], dtype=bool)[labels]
    return (
        -np.log(np.maximum(probabilities[one_hot], 1e-300)).sum(),
        probabilities - one_hot,
    )


def _fit_softmax(
    examples: Words, labels: np.ndarray, ngrams: np.ndarray, num_classes: int
) -> tuple[np.ndarray, ...]:
    rows, columns = _find_known_ngrams(examples, ngrams)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, biases = params[:, :-1], params[:, -1]
        loss, residuals = _log_loss(
            _compute_logits((rows, columns), len(labels), weights) + biases, labels
        )
        weight_gradient = (
            _compute_logits((columns, rows), len(ngrams), residuals.T).T
            + PENALTY * weights
        )
        return loss + PENALTY / 2 * (weights**2).sum(), np.column_stack(
            [weight_gradient, residuals.sum(axis=0)]
        )

    fitted_params = minimise(
        objective, np.zeros((num_classes, len(ngrams) + 1)), iterations=100
    )
    return fitted_params[:, :-1], fitted_params[:, -1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a scale for all logits and a shift for the unknown logit, weakly regularised towards the identity."""
    identity_params = np.array([1.0, 0.0])
    is_unknown = np.eye(logits.shape[1])[0]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(logits * params[0] + is_unknown * params[1], labels)
        gradient = np.array([(residuals * logits).sum(), residuals[:, 0].sum()])
        return loss + ((params - identity_params) ** 2).sum(), gradient + 2 * (
            params - identity_params
        )

    return minimise(objective, identity_params, iterations=50)


def _generate_training_examples(
    family_templates: list[Sequence[str]],
    background_lines: list[str],
    rng: random.Random,
) -> tuple[list[str], np.ndarray]:
    """Return shuffled paragraphs and labels. Positives and hard negatives are augmented alike to avoid label leakage."""

    def augment(text: str) -> str:
        words = text.split()
        retained_words = [
            word for word in words if len(words) < 12 or rng.random() > 0.05
        ]
        left_context, right_context = (
            rng.choice(background_lines or [""]) if rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return " ".join(
            [
                left_context,
                rng.choice(PREFIXES),
                *retained_words,
                rng.choice(SUFFIXES),
                right_context,
            ]
        )

    examples = [(line, 0) for line in background_lines]
    examples += [
        (augment(text), 0)
        for text in ["", *HARD_NEGATIVES, *GRANT_PHRASES]
        for _ in range(20)
    ]
    for label, templates in enumerate(family_templates, 1):
        num_copies = max(EXAMPLES_PER_FAMILY // len(templates), 5)
        examples += [
            (augment(template), label)
            for template in templates
            for _ in range(num_copies)
        ]
    rng.shuffle(examples)
    return [text for text, _ in examples], np.array([label for _, label in examples])
