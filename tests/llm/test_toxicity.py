"""Tests for ordinal regression and toxicity grading. The "toxic" words are made-up placeholders."""

import random

import numpy as np
import pytest

from driftwork.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    gradient,
)
from driftwork.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

NON_TOXIC_WORDS = generate_words(7, 500, "abcdefghijklmnop")
TOXIC_WORDS = ["zorblax", "quuxwit", "vexyturn", "würzroß"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text(num_toxic_words, seed):
    rng = random.Random(seed)
    words = rng.choices(NON_TOXIC_WORDS, k=rng.randint(5, 80)) + rng.choices(
        TOXIC_WORDS, k=num_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


def to_sparse_rows(dense):
    return SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)


@pytest.fixture(scope="module")
def model(spark):
    grades = [0, 0, 0, 1, 4] * 120
    docs = create_documents_df(
        spark, [generate_text(2 * grade, seed) for seed, grade in enumerate(grades)]
    )
    labels = [*enumerate(grades), (3, 1), (0, None), (None, 1), (1, -1), (9999, 1)]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA), "text", "grade"
    )
    return fit_toxicity(
        with_conflicting_columns(docs.union(docs), "toxic", "id", "grade"), labels
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(8)
    features = rng.poisson(0.5, (40, 3)).astype(float)
    grades = rng.integers(0, 4, 40)
    point = np.array([0.3, 1.0, 0.1, -0.5, 0.4, 2.0])

    def loss(params):
        probs = -np.diff(
            exceedance_probabilities(features @ params[:3], params[3:]),
            prepend=1,
            append=0,
        )
        return -np.log(probs[np.arange(40), grades]).sum()

    numeric_grad = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(6) * 1e-6
    ]
    analytic_grad = np.concatenate(
        gradient(to_sparse_rows(features), grades, point[:3], point[3:])
    )
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(9)
    features = rng.poisson(0.4, (8000, 4)).astype(float)
    weights = [2.0, 1.0, 0.5, 0.0]
    thresholds = [1.0, 2.0, 4.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted = fit_ordinal(to_sparse_rows(features), grades, lasso=0, ridge=0, epochs=300)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.15)


def test_predicts_grades_for_held_out_texts(spark, model):
    grades = [0, 1, 4] * 60
    texts = [generate_text(2 * grade, 1000 + seed) for seed, grade in enumerate(grades)]
    predictions = evaluate_column(spark, texts, model.assess("text"))
    assert model.grades == [0, 1, 4] and model.cuts == sorted(model.cuts)
    assert [row.toxicity > 0.5 for row in predictions] == [
        grade > 0 for grade in grades
    ]
    assert np.mean(np.equal([row.grade for row in predictions], grades)) > 0.95
    assert (
        np.abs(np.subtract([row.severity for row in predictions], grades)).mean() < 0.2
    )


def test_detection_is_robust_to_inflection_case_and_padding(spark, model):
    padding = " ".join(NON_TOXIC_WORDS * 100)
    texts = ["ZORBLAXES,(Quuxwitted)!", f"{padding} zorblax WÜRZROß", padding]
    predictions = evaluate_column(spark, texts, model.assess("text"))
    assert [row.toxicity > 0.5 for row in predictions] == [True, True, False]


def test_drop_toxic_preserves_edge_case_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(4, 0)]),
        "toxicity",
        "severity",
    )
    non_toxic_df = drop_toxic(docs.union(docs), model)
    assert non_toxic_df.columns == docs.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS))] * 2
    )


def test_binary_labels_are_graded_by_toxic_word_count(spark):
    toxic_counts = [0, 0, 0, 2, 12] * 80
    docs = create_documents_df(
        spark, [generate_text(count, seed) for seed, count in enumerate(toxic_counts)]
    )
    labels = spark.createDataFrame(
        list(enumerate(min(count, 1) for count in toxic_counts)), LABELS_SCHEMA
    )
    model = fit_toxicity(docs, labels, toxic_grades=2, max_examples=300)
    texts = [generate_text(count, -1) for count in (0, 2, 16)]
    predictions = evaluate_column(spark, texts, model.assess("text"))
    assert [row.grade for row in predictions] == [0, 1, 2]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0), (2, 0)]])
def test_drops_no_rows_when_labels_are_insufficient(spark, labels):
    docs = create_documents_df(spark, ["zorblax", "", "calm"])
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), toxic_grades=3
    )
    assert drop_toxic(docs, model).count() == 3
    assert drop_toxic(create_documents_df(spark, []), model).isEmpty()
