"""Tests that large-input code paths give the same results without writing their largest intermediates to disk."""

from __future__ import annotations

from collections.abc import Mapping

import pytest
from pyspark.sql import DataFrame

from tastemill import session
from tastemill.operators.knn import KnnModel
from tastemill.operators.profiles import Profiles
from tastemill.operators.rules import JACCARD, SimilarityRule
from tastemill.plans.catalog import named_queries
from tastemill.sources import scratch
from tastemill.sources.tables import read_tables
from tests.comparing import assert_same_rows
from tests.settings import configured

SMALL_SHARD_CONF = {session.SHARD_ENTRIES.key: 3_000}


@pytest.fixture
def written(monkeypatch) -> dict[str, list[str]]:
    """Record scratch table paths, grouped by label."""
    paths = {}
    original_scratch_path = scratch.scratch_path

    def scratch_path_spy(spark, label: str) -> str:
        paths.setdefault(label, []).append(path := original_scratch_path(spark, label))
        return path

    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    return paths


def find_tables_with_columns(
    spark, paths_by_label: Mapping[str, list[str]], *columns: str
) -> list[DataFrame]:
    tables = (
        spark.read.parquet(path) for paths in paths_by_label.values() for path in paths
    )
    return [table for table in tables if set(columns) <= set(table.columns)]


@pytest.mark.parametrize(
    "rule, served",
    [
        (JACCARD, "user_id % 3 > 0"),
        (SimilarityRule(min_common=3), "true"),
        (SimilarityRule(), "false"),
    ],
)
def test_lazy_search_scores_match_materialized_lists_with_heavy_and_excluded_users(
    spark, small_dir, rule, served
):
    ratings, requests = read_tables(spark, small_dir, "ratings", "score_requests")
    profiles = Profiles.of(ratings)
    users = requests.filter(served)
    expected = KnnModel.fit(profiles, 33, rule, users=users).score(requests).toArrow()
    with configured(
        spark, {session.BLOCK_ENTRIES.key: 60, session.SHARD_ENTRIES.key: 2_000}
    ):
        model = KnnModel.fit(profiles, 33, rule, users=users)
        assert not isinstance(model.neighbors, DataFrame)
        assert_same_rows(model.score(requests), expected)


def test_binned_search_over_all_users_writes_vectors_once(spark, small_dir, written):
    query = named_queries()["knn_approx"]
    expected = query(spark, small_dir).toArrow()
    with configured(spark, {session.SHARD_ENTRIES.key: 600}):
        assert_same_rows(query(spark, small_dir), expected)
    assert len(find_tables_with_columns(spark, written, "id", "key", "weight")) == 1
