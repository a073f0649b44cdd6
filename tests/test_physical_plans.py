"""Tests for the physical plan properties that the library relies on to scale."""

from __future__ import annotations

import pytest

from tastemill.operators import baseline, predictors, segments, tiers
from tastemill.operators.any_predictor import fit_and_answer
from tastemill.operators.profiles import Profiles
from tastemill.operators.ranking import top_n_per_group
from tastemill.plans import evaluation, similarity, statistics
from tastemill.sources.scratch import materialize, materialize_bucketed
from tests.comparing import assert_same_rows
from tests.settings import configured


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(statistics.item_avg(spark, small_dir))
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "partial_avg" in plan
    assert "rated_at" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_group(
            spark.range(10).selectExpr("id", "id % 2 AS part"),
            ["part"],
            ["id"],
            3,
            "place",
        )
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cosine_similarity_avoids_ratings_self_join(spark, small_dir, plan_of):
    assert "Join" not in plan_of(similarity.sim_cosine(spark, small_dir))


@pytest.mark.parametrize("query", [evaluation.cross_validate_baseline])
def test_tables_above_threshold_are_not_broadcast(spark, small_dir, plan_of, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        plan = plan_of(query(spark, small_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_bucketed_scratch_table_groups_without_shuffle_and_leaves_catalog_unchanged(
    spark, plan_of
):
    tables_before = spark.catalog.listTables()
    bucketed = materialize_bucketed(
        spark.range(9).selectExpr("id div 5 AS part"), "part", "parts"
    )
    counts = bucketed.groupBy("part").count()
    assert (
        "Exchange" not in plan_of(counts)
        and spark.catalog.listTables() == tables_before
    )
    assert_same_rows(counts, [(0, 5), (1, 4)])


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that records the plan of each scratch table a module writes, keyed by table label."""

    def capture_plans(module) -> dict[str, str]:
        plans = {}

        def materialize_spy(df, label):
            df.explain()
            plans[label] = capsys.readouterr().out
            return materialize(df, label)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return plans

    return capture_plans


def test_per_requester_recommendations_and_slots_are_not_broadcast(
    spark, ratings_of, written_plans, capsys
):
    plans = written_plans(tiers)
    ratings = ratings_of([(user, user % 3, 1 + user % 5) for user in range(9)])
    requests = materialize(
        spark.range(9).selectExpr("id AS request_id", "id AS user_id", "2 AS top_n"),
        "requests",
    )
    movies = materialize(
        spark.range(400).selectExpr("id AS item_id", "string(id) AS title"), "movies"
    )
    fit_and_answer(predictors.baseline, ratings, requests, movies).explain()
    for plan in (capsys.readouterr().out, plans["waiting"]):
        assert "SortMergeJoin [asker" in plan and "BroadcastHashJoin [asker" not in plan


def test_backtest_rebalances_by_movie_before_partial_aggregation(
    spark, awkward_dir, written_plans, as_if_huge
):
    plans = written_plans(baseline)
    evaluation.quarterly_backtest(spark, awkward_dir)
    assert (
        "REBALANCE_PARTITIONS_BY_COL" in plans["item_means"].partition("partial_avg")[2]
    )


def test_user_embeddings_are_refined_without_shuffling_partial_sums(
    ratings_of, written_plans
):
    plans = written_plans(segments)
    ratings = ratings_of(
        [(user, movie, 1 + user * movie % 5) for user in range(9) for movie in range(4)]
    )
    segments.compute_user_embeddings(Profiles.of(ratings))
    assert "partial_sum" not in plans["embedding"]
