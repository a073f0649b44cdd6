"""Tests that segmented search meets its recall target, or stays exact, with fewer multiplications than a full scan."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest

from tastemill import session
from tastemill.operators import probes
from tastemill.operators.neighbors import find_neighbors, explode_neighbor_lists
from tastemill.operators.probes import SegmentedSearch
from tastemill.operators.profiles import Profiles
from tastemill.operators.segments import cluster_users
from tastemill.operators.tiles import unpack_lists
from tastemill.sources.tables import read_table
from tests.brute_force import DenseRatingMatrix
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import write_tables
from tests.settings import configured


@pytest.fixture
def shares(monkeypatch) -> list[float]:
    """Record the cost of each round of segment probes as a fraction of a full scan's multiplications."""
    fractions = []
    original_visit = SegmentedSearch._visit

    def visit_spy(search, probes_df, *args):
        costs = {
            row[:2]: row[2]
            for row in collect_rows(
                search.prospects().select("id", "scope", "n_products")
            )
        }
        fractions.append(
            sum(costs[key] for key in collect_rows(probes_df.select("id", "scope")))
            / sum(costs.values())
        )
        return original_visit(search, probes_df, *args)

    monkeypatch.setattr(SegmentedSearch, "_visit", visit_spy)
    return fractions


def test_sampled_threshold_meets_target_recall_at_lower_cost_than_full_scan(
    spark, medium_dir, shares
):
    profiles = Profiles.of(read_table(spark, medium_dir, "ratings"))
    neighbors = SegmentedSearch(
        profiles.comparison(), cluster_users(profiles)
    ).approximate(10, 0.9, sample_users=400)
    ground_truth = {row[:2] for row in DenseRatingMatrix(medium_dir).neighbors(10)}
    recall = len(
        ground_truth
        & set(collect_rows(unpack_lists(neighbors).select("id", "other_id")))
    ) / len(ground_truth)
    assert 0.9 <= recall < 1 and sum(shares) < 0.85


def test_similarity_never_exceeds_segment_upper_bound(spark, awkward_dir):
    dense = DenseRatingMatrix(awkward_dir)
    profiles = Profiles.of(read_table(spark, awkward_dir, "ratings"))
    search = SegmentedSearch(
        profiles.comparison(),
        profiles.users.selectExpr("user_id", "pmod(user_id, 9) AS bin_id"),
    )
    bounds = np.zeros((len(dense.users), 9))
    segments = [user % 9 for user in dense.users]
    for user, segment, bound in collect_rows(search.bounds()):
        bounds[dense.row[user], segment] = bound
    assert (dense.cosine <= bounds[:, segments]).all() and np.median(bounds) < 1


def test_exact_search_prunes_other_genre_segments_for_raters_of_popular_movies(
    spark, tmp_path, shares
):
    # Each user rates 16 of the 20 movies in their genre, plus 3 sampled from the full catalog.
    rng = random.Random(1)
    user_movies = [
        {*rng.sample(range(80), 3), *rng.sample(range(user % 4, 80, 4), 16)}
        for user in range(1_200)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (user, movie, min(max(rng.gauss(1 + movie % 5, 0.8), 1), 5))
            for user, rated_movies in enumerate(user_movies)
            for movie in rated_movies
        ],
    )
    with configured(
        spark, {session.HOT_GROUP_SIZE.key: 50, session.SCAN_PRODUCTS.key: 0}
    ):
        neighbors = find_neighbors(
            Profiles.of(read_table(spark, data_dir, "ratings")), 5
        )
    assert_same_rows(
        explode_neighbor_lists(neighbors), DenseRatingMatrix(data_dir).neighbors(5)
    )
    assert len(shares) == 2 and sum(shares) < 0.95


def test_join_free_candidate_segments_match_join_fallback_for_long_queries(
    spark, small_dir
):
    profiles = Profiles.of(read_table(spark, small_dir, "ratings"))
    search = SegmentedSearch(
        profiles.comparison(),
        profiles.users.selectExpr("user_id", "pmod(user_id, 9) AS bin_id"),
    )
    with configured(spark, {session.BLOCK_ENTRIES.key: 1}):
        joined = search.prospects()
    with configured(spark, {session.SHARD_ENTRIES.key: 600}), mock.patch.object(
        probes, "lookup", None
    ):
        assert_same_rows(search.prospects(), joined, tolerance=2e-9)
