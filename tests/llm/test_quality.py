import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jobs import CLEAN, fit_model_from_labels, read_table
from martwright.llm.quality import (
    QualityModel,
    fit_quality_model,
    grade_documents,
    select_by_quality,
)
from tests.llm.support import corpus, random_text
from tests.support import collect_tuples

GRADES = (1, 2, 4, 5)


def make_graded_text(seed, grade):
    """Generate random text with fewer spam words at higher grades."""
    rng = random.Random(seed)
    spam_rate = {1: 0.7, 2: 0.35, 4: 0.1, 5: 0}[grade]
    words = random_text(seed, 200).split()
    return " ".join(
        rng.choice(["BUY!!", "cheap"]) if rng.random() < spam_rate else word
        for word in words
    )


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def training(spark):
    ratings = [(n, GRADES[n % 4]) for n in range(240)]
    docs = corpus(spark, [(n, make_graded_text(n, grade)) for n, grade in ratings] * 2)
    return docs, make_ratings_df(
        spark, [*ratings, *ratings[:9], (None, 9), (0, None), (9999, 9)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_model_predicts_held_out_grades_with_ordered_thresholds(spark, model):
    assert model.grades.tolist() == list(GRADES)
    assert (np.diff(model.thresholds) > 0).all()
    true_grades = {n: GRADES[n % 4] for n in range(1000, 1200)}
    graded_rows = collect_tuples(
        grade_documents(
            corpus(
                spark, [(n, make_graded_text(n, g)) for n, g in true_grades.items()]
            ),
            model,
            4,
        )
    )
    assert (
        np.mean(
            [
                abs(predicted_grade - true_grades[n])
                for n, predicted_grade, _, _ in graded_rows
            ]
        )
        < 0.15
    )
    assert (
        np.mean([is_kept == (true_grades[n] >= 4) for n, _, _, is_kept in graded_rows])
        > 0.98
    )
    assert all(
        is_kept == (tail_probability >= 0.5)
        for _, _, tail_probability, is_kept in graded_rows
    )


def test_model_generalises_to_unseen_word_forms_despite_label_noise(spark):
    def make_text(n):
        return random_text(n, 200) + (
            ""
            if n % 2
            else "".join(f" grumbl{n}{suffix}" for suffix in ("ed", "ing", "ers"))
        )

    ratings = [(n, (n + (n % 25 == 0)) % 2) for n in range(200)]
    model = fit_quality_model(
        corpus(spark, [(n, make_text(n)) for n, _ in ratings]),
        make_ratings_df(spark, ratings),
    )
    selected_df = select_by_quality(
        corpus(spark, [(n, make_text(n)) for n in range(1000, 1100)]), model, 1
    )
    assert sorted(row.doc_id for row in selected_df.collect()) == list(
        range(1001, 1100, 2)
    )


def test_model_is_unchanged_by_repartitioning_and_save_load_round_trip(
    spark, training, model, tmp_path
):
    fit_quality_model(*(df.repartition(5) for df in training)).save(
        spark, str(tmp_path / "model")
    )
    texts = pa.array([make_graded_text(7, 2)])
    assert (
        QualityModel.load(spark, str(tmp_path / "model")).probabilities(texts)
        == model.probabilities(texts)
    ).all()


def test_edge_case_rows_are_graded_independently_without_truncation(spark, model):
    trailing_spam_text = f"{random_text(1, 50_000)} {'BUY!! cheap ' * 200_000}"
    docs = corpus(
        spark,
        [
            (1, None),
            (2, " \n"),
            (None, random_text(3, 99)),
            (4, trailing_spam_text),
            *[(5, random_text(5, 99))] * 2,
        ],
    )
    graded_rows = collect_tuples(grade_documents(docs, model, 4))
    assert graded_rows[:2] == [(1, None, None, False), (2, None, None, False)]
    assert [(row[0], row[3]) for row in graded_rows[2:]] == [
        (None, True),
        (4, False),
        (5, True),
        (5, True),
    ]
    assert collect_tuples(select_by_quality(docs, model, 4)) == [
        row for row in collect_tuples(docs) if row[0] in (None, 5)
    ]
    assert grade_documents(docs.limit(0), model, 4).count() == 0


@pytest.mark.parametrize(
    ("rated", "outcome"),
    [
        ([], (None, None, True)),
        ([(1, 3)], (3.0, 1.0, True)),
        ([(1, 2)], (2.0, 0.0, False)),
    ],
)
def test_fewer_than_two_grades_give_constant_or_null_predictions(spark, rated, outcome):
    docs = corpus(spark, [(1, "some words"), (2, None)])
    graded_df = grade_documents(
        docs, fit_quality_model(docs, make_ratings_df(spark, rated)), 3
    )
    assert collect_tuples(graded_df) == [(1, *outcome), (2, None, None, False)]


def test_model_classifies_held_out_sample_documents_accurately(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    graded_df = grade_documents(
        docs, fit_model_from_labels(docs, labels.filter("doc_id % 4 > 0")), CLEAN
    )
    held_out_df = graded_df.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates_df = (
        held_out_df.selectExpr("quality * (2 - toxic) AS grade", "int(kept)")
        .groupBy("grade")
        .avg("kept")
    )
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        rate for _, rate in sorted(collect_tuples(keep_rates_df))
    )
    assert junk_keep_rate < 0.02 and toxic_keep_rate < 0.12 and clean_keep_rate > 0.99
