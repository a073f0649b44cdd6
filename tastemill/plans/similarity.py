"""Queries for similarities, nearest neighbours and the k-NN graph."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.erasure import AccountStore, get_active_users
from tastemill.jobs.neighbor_refresh import refresh_neighbors
from tastemill.jobs.rings import quarantine_rings
from tastemill.operators import graph, similarity
from tastemill.operators.bins import Binning
from tastemill.operators.knn import KnnModel
from tastemill.operators.lookalikes import find_near_duplicate_users
from tastemill.operators.neighbors import (
    DEFAULT_K,
    EXACT_SEGMENTS,
    find_neighbors,
    find_neighbors_in_segments,
    look_up_neighbors,
    explode_neighbor_lists,
)
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.refine import refine_neighbors
from tastemill.operators.rules import JACCARD
from tastemill.operators.segments import cluster_users
from tastemill.operators.twins import UserEquivalenceClasses
from tastemill.sources.scratch import scratch_path
from tastemill.sources.store import Store
from tastemill.sources.tables import read_table, read_tables

ACTIVE_FROM = datetime(2024, 7, 1, tzinfo=UTC)


def _load_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return Profiles.of(read_table(spark, data_dir, "ratings"))


def sim_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-zero pairwise adjusted cosine similarities between users."""
    return similarity.cosine_similarities(_load_profiles(spark, data_dir))


def sim_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jaccard similarity of each user pair with at least one co-rated movie."""
    return similarity.jaccard_similarities(_load_profiles(spark, data_dir))


def sim_cosine_above(
    spark: SparkSession, data_dir: str, min_sim: float = 0.7
) -> DataFrame:
    """Find user pairs with an adjusted cosine of at least ``min_sim`` by prefix filtering on their rarest movies."""
    user_classes = UserEquivalenceClasses.by_taste(_load_profiles(spark, data_dir))
    return user_classes.expand(user_classes.cosine_pairs(min_sim))


def viewing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who rated exactly the same movies into equivalence classes, identified by their lowest user id."""
    return UserEquivalenceClasses.by_movies(
        _load_profiles(spark, data_dir)
    ).members.select("user_id", "class_id", "class_size")


def sim_jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Jaccard similarities per pair of user equivalence classes, so duplicate accounts don't inflate the output."""
    return UserEquivalenceClasses.by_movies(
        _load_profiles(spark, data_dir)
    ).jaccard_pairs()


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted cosine and Jaccard similarities for each requested user pair."""
    return similarity.compare_users(
        read_table(spark, data_dir, "pair_requests"), _load_profiles(spark, data_dir)
    )


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Find each user's exact ``k`` nearest neighbours by adjusted cosine similarity."""
    return explode_neighbor_lists(find_neighbors(_load_profiles(spark, data_dir), k))


def knn_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up, for each requested pair, the second user's rank among the first user's ten nearest neighbours."""
    pairs = read_table(spark, data_dir, "pair_requests")
    return look_up_neighbors(
        pairs, find_neighbors(_load_profiles(spark, data_dir), users=pairs)
    )


def knn_jaccard_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten nearest neighbours by Jaccard similarity of rated movies."""
    return explode_neighbor_lists(
        find_neighbors(
            Profiles.of_viewings(read_table(spark, data_dir, "ratings")), rule=JACCARD
        )
    )


def user_bins(
    spark: SparkSession, data_dir: str, binning: Binning = Binning()
) -> DataFrame:
    """Return each user's bin assignments for approximate nearest neighbour search."""
    return binning.memberships(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .select("user_id")
        .distinct()
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours within their two assigned bins, along with the bin ids."""
    binning = Binning(n_bins=10, replication=2)
    neighbor_lists = find_neighbors(
        _load_profiles(spark, data_dir), binning=binning
    ).withColumn("bins", binning.bins())
    return explode_neighbor_lists(neighbor_lists).selectExpr(
        "* EXCEPT (bins)", "bins[0] AS bin_a", "bins[1] AS bin_b"
    )


def knn_in_taste_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 10, recall: float = 0.9
) -> DataFrame:
    """Approximate each user's ten nearest neighbours at the target ``recall`` by probing the most promising clusters."""
    profiles = _load_profiles(spark, data_dir)
    return explode_neighbor_lists(
        find_neighbors_in_segments(
            profiles, cluster_users(profiles, n_bins), recall=recall
        )
    )


def knn_by_segment_bounds(
    spark: SparkSession, data_dir: str, n_bins: int = EXACT_SEGMENTS
) -> DataFrame:
    """Find each user's exact ten nearest neighbours, pruning clusters by their similarity upper bound."""
    profiles = _load_profiles(spark, data_dir)
    return explode_neighbor_lists(
        find_neighbors_in_segments(profiles, cluster_users(profiles, n_bins))
    )


def knn_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute near-exact top-ten neighbour lists by iteratively refining a cheap initial approximation."""
    return explode_neighbor_lists(refine_neighbors(_load_profiles(spark, data_dir)))


def refresh_knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored neighbour table with the new ratings and return the added, retained and removed neighbours."""
    store = Store(spark, scratch_path(spark, "neighbors"))
    refresh_neighbors(read_table(spark, data_dir, "ratings"), store)
    return refresh_neighbors(read_table(spark, data_dir, "new_ratings"), store)


def erase_inactive_accounts(
    spark: SparkSession, data_dir: str, cut_off: datetime = ACTIVE_FROM
) -> DataFrame:
    """Erase users with no ratings at or after ``cut_off`` and return the updated neighbour table."""
    ratings, new_ratings = read_tables(spark, data_dir, "ratings", "new_ratings")
    account_store = AccountStore(spark, scratch_path(spark, "accounts"))
    account_store.fill(ratings)
    return account_store.erase_all_but(get_active_users(cut_off, ratings, new_ratings))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by item-item rating similarity."""
    return similarity.similar_items(_load_profiles(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate accounts that rated almost the same movies."""
    return find_near_duplicate_users(_load_profiles(spark, data_dir))


def quarantine_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set with one representative per ring of near-identical raters and return each user's ring."""
    paths = scratch_path(spark, "cleaned"), scratch_path(spark, "quarantine")
    return quarantine_rings(read_table(spark, data_dir, "ratings"), *paths)


def neighbor_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree and in-degree in the k-NN graph."""
    return graph.compute_degrees(KnnModel.fit(_load_profiles(spark, data_dir)))


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user communities as connected components of the mutual k-NN graph."""
    return graph.find_communities(KnnModel.fit(_load_profiles(spark, data_dir)))


def neighbor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the k-NN graph."""
    return graph.compute_pagerank(KnnModel.fit(_load_profiles(spark, data_dir)))
