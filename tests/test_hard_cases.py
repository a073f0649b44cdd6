"""Tests with adversarial inputs that target the operators' optimizations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tastemill.operators import linear, predictors, segments
from tastemill.operators.evaluation import estimate_mae_from_sample
from tastemill.operators.experiments import evaluate_blend
from tastemill.operators.graph import connected_components
from tastemill.operators.joins import union_all
from tastemill.operators.profiles import Profiles
from tastemill.sources.tables import read_table
from tests.brute_force import DenseRatingMatrix, held_out
from tests.comparing import assert_same_rows, collect_rows
from tests.settings import LARGE_SCALE_CONF, configured


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["default", "huge"])
def test_each_long_chain_forms_one_connected_component(spark, settings):
    edges = (
        spark.range(3000)
        .filter("id != 1000")
        .selectExpr("stack(2, id, id + 1, id + 1, id) AS (node, peer)")
    )
    with configured(spark, settings):
        label_by_node = dict(collect_rows(connected_components(edges)))
    assert Counter(label_by_node.values()) == {
        label_by_node[0]: 1001,
        label_by_node[3000]: 2000,
    }


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_solver_converges_when_extrapolation_stalls(
    spark, monkeypatch, broadcast_limit
):
    # Values grow along this chain, so extrapolating from a few iterations cannot reduce the residual.
    monkeypatch.setattr(linear, "STEPS_PER_CYCLE", 3)
    constants = spark.range(8).selectExpr("id", "int(id = 0) AS constant")
    edges = spark.range(7).selectExpr("id", "id + 1 AS to_id", "5D AS weight")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            linear.solve(constants, edges, ["id"]),
            [(node, 5.0**node) for node in range(8)],
        )


def test_sampling_ignores_partitioning_and_draws_duplicates_independently(ratings_of):
    train = ratings_of([(1, 1, 3)])
    test = ratings_of(
        [*((user, 1, 1 + user % 5) for user in range(1_000)), *[(7, 7, 3)] * 1_000]
    )
    original, repartitioned = (
        estimate_mae_from_sample(predictors.global_mean, train, df).first()
        for df in (test, test.repartition(5))
    )
    assert_same_rows([original], [repartitioned])
    assert 150 < original.n_sampled < 250


def test_blend_breaks_ties_with_minimum_norm_weights(ratings_of):
    # All four predictors return 3 for unseen users and movies.
    weights = evaluate_blend(
        ratings_of([(1, 1, 3)]),
        ratings_of([(2, 2, 4), (3, 3, 5)]),
        ratings_of([(4, 4, 4)]),
    )
    assert_same_rows(weights, [(2, 1, 4.5 / 37, *[13.5 / 37] * 4, 0.5)])


def test_clustering_respects_max_share_with_duplicate_profiles(ratings_of):
    rng = random.Random(4)
    duplicates = [(user, movie, 1 + movie) for user in range(300) for movie in range(4)]
    zero_variance = [(user, 1, 3) for user in range(300, 500)]
    others = [
        (user, movie, rng.randint(1, 5))
        for user in range(500, 600)
        for movie in rng.sample(range(30), 8)
    ]
    bins = segments.cluster_users(
        Profiles.of(ratings_of(duplicates + zero_variance + others)), max_share=0.25
    )
    sizes = Counter(bin_id for _, bin_id in collect_rows(bins))
    assert sum(sizes.values()) == 600 and max(sizes.values()) == 0.25 * 600


def test_farthest_users_of_full_segment_overflow_to_next_nearest(spark):
    distances = [
        (1, [0.1, 0.9, 0.5]),
        (2, [0.3, 0.9, 0.5]),
        (3, [0.2, 0.9, 0.4]),
        (4, [0.4, 0.5, 0.9]),
    ]
    assignments = segments._assign_bins_with_capacity(
        spark.createDataFrame(distances, ["user_id", "distances"]), room=[1, 2, 1]
    )
    assert_same_rows(assignments, [(1, 0), (2, 1), (3, 2), (4, 1)])


def test_factor_predictions_are_independent_of_spark_conf(spark, small_dir):
    dense = DenseRatingMatrix(small_dir)
    test = held_out(small_dir)
    results = []
    pairs = spark.createDataFrame(test, "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    for settings in (
        {},
        LARGE_SCALE_CONF,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": "false"},
    ):
        with configured(spark, settings):
            results.append(
                collect_rows(
                    predictors.factors(read_table(spark, small_dir, "ratings"), pairs)
                )
            )
        assert_same_rows(results[-1], results[0])
    error = sum(abs(rating - prediction) for *_, rating, prediction in results[0])
    assert error <= 0.85 * sum(
        abs(rating - dense.predict(user, item, [])) for user, item, rating in test
    )
