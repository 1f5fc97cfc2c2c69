"""Tests for the ordinal quality classifier."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millage.llm import ordinal
from millage.llm.corpus import read_corpus
from millage.llm.ordinal import (
    OrdinalModel,
    fit_ordinal_model,
    grade_documents,
    extract_hashed_features,
)
from millage.llm.queries import CLEAN, fit_quality_model
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import frame, in_order, rows

GRADES = (1, 2, 4, 7)


def generate_graded_text(seed):
    """Generate synthetic text, replacing more words with "spam" for lower grades."""
    rng, rank = Random(seed), seed % len(GRADES)
    return " ".join(
        "spam" if rng.random() < (0.6, 0.3, 0.1, 0)[rank] else word
        for word in generate_text(seed, 300).split()
    )


def make_ratings_df(spark, records):
    return frame(spark, "doc_id long, grade int", records)


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(seed, GRADES[seed % 4]) for seed in range(400)] + [
        (0, 1),
        (None, 3),
        (5, None),
        (9999, 3),
    ]
    return fit_ordinal_model(
        documents(spark, [(n, generate_graded_text(n)) for n in range(400)]),
        make_ratings_df(spark, ratings),
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    unseen_df = documents(
        spark, [(seed, generate_graded_text(seed)) for seed in range(400, 600)]
    )
    tail_probs = np.array(
        [
            [row[3] for row in rows(grade_documents(unseen_df, model, grade))]
            for grade in (*GRADES, 8)
        ]
    )
    grade_probs = -np.diff(tail_probs, axis=0)

    assert model.grades == GRADES and list(model.thresholds) == sorted(model.thresholds)
    assert (grade_probs >= 0).all() and grade_probs.sum(axis=0) == pytest.approx(1)
    assert (grade_probs.argmax(axis=0) == np.arange(200) % 4).mean() >= 0.95
    assert [
        row[2] for row in rows(grade_documents(unseen_df, model, 4))
    ] == pytest.approx(GRADES @ grade_probs)


def test_fit_recovers_class_priors_for_uninformative_texts(spark):
    docs_df = documents(spark, [(doc_id, "same") for doc_id in range(100)])
    fitted_model = fit_ordinal_model(
        docs_df, make_ratings_df(spark, enumerate([0] * 20 + [1] * 50 + [2] * 30))
    )
    tail_probs = [
        grade_documents(docs_df, fitted_model, grade).first().tail_probability
        for grade in (1, 2)
    ]
    assert tail_probs == pytest.approx([0.8, 0.3], abs=0.01)


def test_keep_rates_match_held_out_sample_labels(spark, sample_dirs):
    docs_df, labels_df = (
        read_corpus(spark, str(sample_dirs / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = "pmod(hash(doc_id), 4) = 0"
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, labels_df.filter(f"NOT {held_out}")), CLEAN
    )
    eval_df = graded_df.join(labels_df.filter(held_out), "doc_id")
    eval_df = eval_df.selectExpr("quality * (2 - toxic) AS grade", "int(kept) AS kept")
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        rate for _, rate in rows(eval_df.groupBy("grade").avg("kept"))
    )
    assert junk_keep_rate <= 0.02 and toxic_keep_rate <= 0.1 and clean_keep_rate >= 0.98


def test_grading_handles_edge_case_rows(spark, model):
    actual = rows(grade_documents(documents(spark, EDGE_CASE_ROWS), model, min_grade=1))
    assert in_order((row[0], row[4]) for row in actual) == in_order(
        (n, bool(split_words(t))) for n, t in EDGE_CASE_ROWS
    )
    assert [row[1] for row in actual if row[0] in (1, 2, 3)] == [0, 0, 0]
    assert np.isfinite([row[1:4] for row in actual]).all()
    assert rows(grade_documents(documents(spark, []), model, 1)) == []


def test_fit_handles_edge_case_rows_and_missing_ratings(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert fit_ordinal_model(
        docs_df, make_ratings_df(spark, [(n, n % 2) for n in range(10)] + [(9, 0)])
    ).grades == (0, 1)
    assert (
        fit_ordinal_model(documents(spark, []), make_ratings_df(spark, [(1, 1)])).grades
        == ()
    )

    single_word_df = docs_df.filter("doc_id = 4")
    assert rows(
        grade_documents(
            single_word_df, fit_ordinal_model(docs_df, make_ratings_df(spark, [])), 2
        )
    ) == [(4, 0, None, 1, True)]
    assert rows(
        grade_documents(
            single_word_df,
            fit_ordinal_model(docs_df, make_ratings_df(spark, [(5, 1)])),
            2,
        )
    ) == [(4, 0, 1, 0, False)]


def test_training_sample_respects_size_limits(spark):
    docs_df = documents(spark, [(n, "one") for n in range(50)])
    ratings_df = make_ratings_df(spark, [(n, n) for n in range(50)])
    assert len(fit_ordinal_model(docs_df, ratings_df, max_examples=5).grades) == 5
    assert len(fit_ordinal_model(docs_df, ratings_df, max_feature_values=6).grades) == 3


def test_gradient_matches_finite_differences_and_fit_matches_newton_method(
    spark, monkeypatch
):
    rng = Random(0)
    objectives = []
    original_minimize = ordinal._minimize
    ranks = np.arange(150) % 3
    texts = [
        " ".join(rng.choices(["bad", "so", "Good."], [3 - rank, 2, 1 + rank], k=4))
        for rank in ranks
    ]

    def record_and_minimize(objective, params):
        objectives.append(objective)
        return original_minimize(objective, params)

    monkeypatch.setattr(ordinal, "_minimize", record_and_minimize)
    monkeypatch.setattr(
        ordinal,
        "_relevance",
        lambda parts, n_features, grades: np.linspace(0.5, 2, n_features),
    )
    fitted_model = fit_ordinal_model(
        documents(spark, enumerate(texts)),
        make_ratings_df(spark, enumerate(ranks.tolist())),
        ridge=0.5,
    )
    scale = np.linspace(0.5, 2, len(fitted_model.features))
    feature_matrix = np.zeros((len(texts), len(fitted_model.features)))
    for row, feature, value in zip(
        *extract_hashed_features(pa.array(texts)), strict=True
    ):
        feature_matrix[row, fitted_model.features == feature] = value

    def compute_loss(params):
        thresholds = np.array([params[0], params[0] + np.exp(params[1])])
        cumulative_probs = 1 / (
            1 + np.exp((feature_matrix @ (params[2:] * scale))[:, None] - thresholds)
        )
        label_probs = np.diff(cumulative_probs, prepend=0, append=1)[
            np.arange(len(texts)), ranks
        ]
        return 0.25 * params[2:] @ params[2:] - np.log(label_probs).sum()

    def estimate_gradient(func, params):
        return (
            np.array(
                [
                    func(params + step) - func(params - step)
                    for step in 1e-4 * np.eye(len(params))
                ]
            )
            / 2e-4
        )

    params = np.random.default_rng(0).normal(0, 0.2, 2 + len(scale))
    assert objectives[0](params) == (
        pytest.approx(compute_loss(params)),
        pytest.approx(estimate_gradient(compute_loss, params), abs=1e-5),
    )
    for _ in range(12):
        params -= np.linalg.solve(
            estimate_gradient(lambda x: estimate_gradient(compute_loss, x), params),
            estimate_gradient(compute_loss, params),
        )
    assert fitted_model.weights == pytest.approx(params[2:] * scale, abs=0.1)
    margins = (feature_matrix @ (params[2:] * scale))[:, None] - (
        params[0],
        params[0] + np.exp(params[1]),
    )
    assert (feature_matrix @ fitted_model.weights)[
        :, None
    ] - fitted_model.thresholds == pytest.approx(margins, abs=0.05)


def test_probability_threshold_is_inclusive(spark):
    uniform_model = OrdinalModel(
        (0, 1), (0.0,), np.empty(0, np.int32), np.empty(0, np.float32)
    )
    assert rows(grade_documents(documents(spark, [(1, "word")]), uniform_model, 1)) == [
        (1, 0, 0.5, 0.5, True)
    ]
