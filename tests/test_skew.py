"""Tests that skew from hot keys, popular movies and duplicate accounts changes partitioning but not results."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill import session
from tastemill.operators import ranking, search, tiles
from tastemill.operators.bins import Binning
from tastemill.operators.crowds import RankedHotKeyIndex, find_hot_keys, cap_duplicates
from tastemill.operators.joins import lookup, repeated_lookup, salt_counts, salted_join
from tastemill.operators.neighbors import find_neighbors, explode_neighbor_lists
from tastemill.operators.profiles import Profiles
from tastemill.operators.rules import COSINE, JACCARD, POSITIVE_COSINE
from tastemill.plans import similarity, similarity_sql
from tastemill.sources.tables import read_table
from tests.brute_force import DenseRatingMatrix
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import NEW_YEAR, write_tables
from tests.settings import LARGE_SCALE_CONF, compute_all, configured

SMALL_HOT_GROUP_CONF = {session.HOT_GROUP_SIZE.key: 50}
FIXED_PARTITION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 12,
}


def make_skewed_ratings() -> list[tuple]:
    """Generate ratings where nearly all users rate movie 1, about half rate movie 2, and a quarter are duplicates."""
    rng, rows = random.Random(1), []
    for user in rng.sample(range(1000), 300):
        movies = (
            [1] * (rng.random() < 0.95)
            + [2] * (rng.random() < 0.5)
            + rng.sample(range(3, 200), rng.randint(0, 3))
        )
        rows += [(user, movie, rng.randint(1, 5)) for movie in movies]
    duplicate_profile = ((1, 5), (7, 1), (8, 4), (9, 2))
    return rows + [
        (user, movie, rating)
        for user in range(1000, 1100)
        for movie, rating in duplicate_profile
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    ratings = make_skewed_ratings()
    requests = [
        (request_id, user, request_id % 9, NEW_YEAR)
        for request_id, (user, _, _) in enumerate(ratings)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), ratings=ratings, score_requests=requests
    )


@pytest.fixture(scope="module")
def profiles(spark, crowded_dir) -> Profiles:
    return Profiles.of(read_table(spark, crowded_dir, "ratings"))


def test_only_popular_movies_remain_hot_keys_after_capping_duplicates(spark, profiles):
    with configured(spark, SMALL_HOT_GROUP_CONF):
        capped = cap_duplicates(profiles.vectors(), k=3)
        assert capped.filter("id >= 1000").select("id").distinct().count() == 4
        assert_same_rows(find_hot_keys(capped).select("key"), [(1,), (2,)])


@pytest.mark.parametrize(
    "settings",
    [SMALL_HOT_GROUP_CONF, {**LARGE_SCALE_CONF, session.BLOCK_ENTRIES.key: 8}],
)
def test_pruned_searches_are_exact(spark, crowded_dir, profiles, monkeypatch, settings):
    monkeypatch.setattr(search, "FIRST_DEPTH", 1)
    monkeypatch.setattr(search, "DEEPENING", 6)
    dense = DenseRatingMatrix(crowded_dir)
    binning = Binning(5, 2)
    cases = {
        (COSINE, None): dense.cosine,
        (POSITIVE_COSINE, None): np.maximum(dense.cosine, 0),
        (JACCARD, None): dense.jaccard,
        (COSINE, binning): dense.sharing_a_bin(
            collect_rows(binning.memberships(profiles.users))
        ),
    }

    def run_search(rule, binning):
        return explode_neighbor_lists(
            find_neighbors(profiles, 3, rule, binning=binning)
        )

    with configured(spark, settings):
        futures = compute_all({case: partial(run_search, *case) for case in cases})
    for case, sims in cases.items():
        assert_same_rows(futures[case].result(), dense.neighbors(3, sims))


@pytest.mark.parametrize("rule", [COSINE, JACCARD])
def test_search_reads_only_top_ranked_entries_of_hot_key(ratings_of, rule):
    # Each user rates only one other movie, so the pruning bound has to handle many ties.
    rng = random.Random(2)
    profiles = Profiles.of(
        ratings_of(
            [
                (user, movie, rng.randint(1, 5))
                for user in range(2000)
                for movie in (-1, user)
            ]
        )
    )
    vectors = (
        profiles.vectors().filter("weight != 0")
        if rule is COSINE
        else profiles.vectors().withColumn("weight", F.lit(1.0))
    )
    hot_key_index = RankedHotKeyIndex(
        vectors, vectors.sparkSession.sql("SELECT -1L AS key"), rule
    )
    neighbors = search.nearest(profiles.comparison(), 3, rule)
    assert hot_key_index.unsettled(vectors, neighbors, depth=10, k=3).isEmpty()


def test_similar_movies_are_exact_when_some_users_rate_every_movie(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "FIRST_DEPTH", 1)
    rng = random.Random(3)
    ratings = [
        (user, movie, rng.randint(1, 5))
        for movie in range(150)
        for user in (0, 1, *rng.sample(range(2, 60), 4))
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    with configured(spark, SMALL_HOT_GROUP_CONF):
        assert_matches_sql(
            similarity.similar_movies(spark, data_dir),
            similarity_sql.SIMILAR_MOVIES,
            data_dir,
        )


def test_tiles_stay_within_size_limits(spark, profiles, as_if_huge):
    tiles_df = tiles.partition_into_tiles(profiles.vectors(), profiles.vectors()).rows
    tile_sizes = tiles_df.groupBy("block", "shard").agg(
        F.expr("sum(size(left_id)) AS n_left"), F.expr("sum(size(right_id)) AS n_right")
    )
    n_left, n_right = tile_sizes.agg(F.max("n_left"), F.max("n_right")).first()
    assert n_left <= 2 * session.BLOCK_ENTRIES.of(
        spark
    ) and n_right <= 1.25 * session.SHARD_ENTRIES.of(spark)


def test_top_n_merges_many_shards_in_stages(spark):
    scores = spark.range(3000).selectExpr(
        "id % 2 AS id", "id AS other_id", "id % 1000 / 1000 AS score"
    )
    top_n = tiles.keep_top_n(scores, 2, n_sources=100_000).select(
        "id", "place", "other_id"
    )
    assert_same_rows(top_n, [(0, 1, 998), (0, 2, 1998), (1, 1, 999), (1, 2, 1999)])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_shuffle_partitions(spark, as_if_huge, hot_key):
    facts = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    with configured(spark, FIXED_PARTITION_CONF):
        joined = lookup(
            facts, spark.range(30_000).selectExpr("id AS key", "-id AS value"), "key"
        )
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    facts = spark.range(300).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 99 WHEN 2 THEN id END AS key",
        "id % 5 AS tag",
    )
    lookup_df = spark.range(40).selectExpr(
        "int(nullif(id % 20, 0)) AS key", "id AS value"
    )
    assert_same_rows(
        lookup(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_repeated_lookup_matches_plain_joins(spark, as_if_huge):
    facts = spark.range(300).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    with repeated_lookup(facts, ["key"]) as join_with:
        for lookup_df in (
            spark.range(size).selectExpr("int(id) AS key", "-id AS value")
            for size in (5, 50)
        ):
            assert_same_rows(join_with(lookup_df), facts.join(lookup_df, "key"))


def test_salt_count_scales_with_hot_key_row_count(spark, as_if_huge):
    # Key 0 has 500 rows, 1,200 keys have 25 each, and 100 keys have one.
    facts = spark.range(30_600).selectExpr(
        "if(id < 500, 0, if(id < 30500, id div 25, id)) AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1_000}):
        salts = salt_counts(facts, ["key"])
    assert sorted(salts.values()) == [3] * 1_200 + [50]
    keys = facts.distinct()
    assert_same_rows(salted_join(facts, keys, ["key"], "inner", salts), facts)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "int(id >= 100) AS part")
    with configured(spark, FIXED_PARTITION_CONF):
        numbered = ranking.add_row_numbers(
            df, [F.desc("id")], "place", by=["part"]
        ).select("id", "place")
        assert_same_rows(
            numbered, [(i, (99 if i < 100 else 499) - i) for i in range(500)]
        )


def test_large_top_n_and_long_ranges_are_split_correctly(spark, monkeypatch):
    top_n = ranking.top_n_per_group(
        spark.range(5000).selectExpr("id", "0 AS part"), ["part"], ["id"], 1500, "place"
    )
    assert_same_rows(top_n.select("id", "place"), [(i, i + 1) for i in range(1500)])
    monkeypatch.setattr(ranking, "RUN_LENGTH", 4)
    exploded = ranking.explode_range(spark.range(-1, 10), "id", "number")
    assert_same_rows(exploded, [(stop, i) for stop in range(10) for i in range(stop)])
