"""Tests for the factorisation machine quality model: logits, gradients, training and scoring."""

from __future__ import annotations

from itertools import combinations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.llm import quality_model, queries
from tastemill.llm.quality_model import RANK, FeatureBatch, QualityModel
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text

INDEXES = [[0, 3, 4, 7], [0], [0, 1, 3]]
VALUES = [[1.0, 0.5, -2.0, 1.0], [1.0], [1.0, 3.0, 0.25]]


def make_batch(parameters: np.ndarray) -> FeatureBatch:
    return FeatureBatch(parameters, pa.array(INDEXES), pa.array(VALUES))


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(0, 0.3, (8, 1 + RANK))


def test_sum_of_squares_identity_matches_pairwise_sum(parameters):
    for logit, indexes, values in zip(make_batch(parameters).logits, INDEXES, VALUES):
        terms = [parameters[index] * value for index, value in zip(indexes, values)]
        assert logit == pytest.approx(
            sum(terms)[0] + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_gradients_match_finite_differences(parameters):
    labels = np.array([1.0, 0.0, 0.0])
    batch = make_batch(parameters)

    def compute_loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * make_batch(weights).logits).sum()

    for index in np.ndindex(parameters.shape):
        delta = np.zeros_like(parameters)
        delta[index] = 1e-6
        numerical_gradient = (
            compute_loss(parameters + delta) - compute_loss(parameters - delta)
        ) / 2e-6
        assert batch.gradients(labels)[
            batch.indexes == index[0], index[1]
        ].sum() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_interaction_between_word_and_metadata(spark):
    # The label is an XOR-style function of the word and the metadata, which a linear model cannot represent.
    docs = make_documents(
        spark,
        [(n, ["left", "rite"][n % 2], None, None, n // 2 % 2) for n in range(800)],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = n_chars) AS label")
    model = QualityModel.fit(docs, labels, metadata=["n_chars"], n_passes=6)
    assert (
        model.score(docs)
        .join(labels, "doc_id")
        .filter("abs(score - label) > 0.2")
        .isEmpty()
    )


def test_model_is_independent_of_partitioning_and_non_feature_columns(spark):
    docs = make_documents(
        spark,
        [
            (
                n,
                make_random_text(n, 40).upper() if n % 3 else make_random_text(n, 40),
                "xx",
                "web",
            )
            for n in range(90)
        ],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    pruned_docs = docs.drop("lang", "source")
    model = QualityModel.fit(docs, labels, max_examples=50)
    refit_model = QualityModel.fit(
        pruned_docs.repartition(5, "text"), labels, max_examples=50
    )
    assert np.array_equal(model.parameters, refit_model.parameters)
    assert_same_rows(
        model.score(docs, carry=["text"]),
        model.score(pruned_docs.withColumn("doc_id", F.lit(0)), ["text"]),
    )


def test_scores_all_edge_case_rows(spark, odd_corpus_dir):
    rows = collect_rows(queries.quality_scores(spark, odd_corpus_dir))
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        held_out is not None and 0 <= score <= 1 and predicted == (score >= 0.3)
        for _, held_out, score, predicted in rows
    )


def test_scores_are_one_half_without_training_examples(spark, no_docs, odd_docs):
    model = QualityModel.fit(
        odd_docs,
        spark.sql("SELECT 1L AS doc_id, CAST(NULL AS INT) AS label"),
        n_passes=1,
    )
    assert model.score(no_docs).isEmpty()
    assert_same_rows(model.score(odd_docs, carry=()).distinct(), [(0.5,)])


def test_holdout_recall_meets_thresholds(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, medium_dir).join(labels, "doc_id")
    recalls = dict(
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[0] >= 0.85 and recalls[1] >= 0.97


def test_unmatched_labels_do_not_count_towards_example_limit(spark):
    docs = make_documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)])
    labels = spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS label")
    assert (
        quality_model._build_training_set(docs, labels, (), limit=30, seed=0).count()
        == 20
    )


def test_scores_match_brute_force_sum_over_feature_pairs(spark):
    texts = ["", "One", "the same words, the SAME words\n42 #"]
    shape = (quality_model.N_FEATURES, 1 + quality_model.RANK)
    parameters = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
    expected = []
    for doc_id, text in enumerate(texts):
        indexes, values = quality_model.features(text.encode(), [])
        terms = parameters[indexes].astype(float) * values[:, None]
        logit = terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append((doc_id, 1 / (1 + np.exp(-logit))))
    assert_same_rows(
        QualityModel(parameters).score(make_documents(spark, list(enumerate(texts)))),
        expected,
        1e-5,
    )
