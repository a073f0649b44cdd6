"""Streaming jobs that serve predictions and keep recommendations up to date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup, materialize_if_large
from tastemill.operators.knn import KnnModel
from tastemill.operators.neighbors import DEFAULT_K
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.operators.recommend import (
    DEFAULT_TOP_N,
    Catalogue,
    find_guest_neighbors,
    recommend_to_guests,
)
from tastemill.sources.buckets import KeyedTable
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Transaction, Snapshot, Table, latest_by_key
from tastemill.streaming.runner import StreamJob

PREDICTIONS = Table(
    "predictions",
    "request_id BIGINT, user_id BIGINT, item_id BIGINT, prediction DOUBLE",
)
SHEET_ENTRIES = Table(
    "entries", "user_id BIGINT, item_id BIGINT, rating DOUBLE", key=("user_id",)
)
SHEET_RECOMMENDATIONS = Table(
    "lists",
    "user_id BIGINT, picks ARRAY<STRUCT<rec_rank INT, item_id BIGINT, title STRING, prediction DOUBLE>>",
    latest_by_key("user_id"),
)


def score_stream(requests: DataFrame, model: KnnModel) -> StreamJob:
    """Score each request with a fitted model and append the result to ``PREDICTIONS``.

    The model is bucketed by key once. Each batch looks up its users, their neighbour lists and the neighbours' ratings.
    """
    users = KeyedTable(model.profiles.users, "user_id")
    neighbor_lists = KeyedTable(model.lists, "user_id")
    ratings = KeyedTable(model.profiles.entries, *PAIR_KEYS)
    global_avg = model.profiles.global_avg

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_requests = materialize(batch_df, "batch")
        batch_neighbors = materialize_if_large(
            neighbor_lists.matching(batch_requests), "lists"
        )
        neighbor_item_pairs = lookup(
            batch_requests, batch_neighbors, "user_id", "inner"
        ).selectExpr("explode(neighbor_ids) AS user_id", "item_id")
        neighbor_ratings = materialize_if_large(
            ratings.matching(neighbor_item_pairs), "votes"
        )
        batch_profiles = Profiles(
            users.matching(batch_requests), neighbor_ratings, global_avg
        )
        txn.append(
            PREDICTIONS,
            KnnModel(batch_profiles, batch_neighbors, model.k).predict(batch_requests),
        )

    return StreamJob(requests, process_batch)


def recommend_stream(
    entries: DataFrame,
    profiles: Profiles,
    catalogue: Catalogue,
    k: int = DEFAULT_K,
    n: int = DEFAULT_TOP_N,
) -> StreamJob:
    """Recompute recommendations for each user with new sheet entries, using all of their entries so far.

    The existing ``profiles`` are bucketed by movie and by user once. Each batch looks up the raters of the movies on
    its sheets, then the rating histories of the nearest neighbours among them.
    """
    ratings_by_movie = KeyedTable(profiles.entries, "item_id")
    ratings_by_user = KeyedTable(profiles.entries, "user_id")

    def lookup_profiles(table: KeyedTable, keys_df: DataFrame) -> Profiles:
        return replace(
            profiles, entries=materialize_if_large(table.matching(keys_df), "excerpt")
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        updated_users = txn.append(SHEET_ENTRIES, batch_df).select("user_id").distinct()
        guest_profiles = Profiles.of(
            txn.read_matching(SHEET_ENTRIES, updated_users), recency=()
        )
        neighbors = find_guest_neighbors(
            guest_profiles, lookup_profiles(ratings_by_movie, guest_profiles.entries), k
        )
        neighbor_profiles = lookup_profiles(
            ratings_by_user, neighbors.selectExpr("explode(neighbor_ids) AS user_id")
        )
        recommendations = recommend_to_guests(
            guest_profiles, KnnModel(neighbor_profiles, neighbors, k), catalogue, n
        )
        recommendation_lists = recommendations.groupBy("user_id").agg(
            F.expr(
                "collect_list(struct(rec_rank, item_id, title, prediction)) AS picks"
            )
        )
        txn.append(
            SHEET_RECOMMENDATIONS,
            updated_users.join(recommendation_lists, "user_id", "left"),
        )

    return StreamJob(filter_valid_ratings(entries), process_batch)


def read_sheet_recommendations(store: Snapshot) -> DataFrame:
    """Return the current sheet recommendations, one row per user and movie."""
    return store.read(SHEET_RECOMMENDATIONS).selectExpr("user_id", "inline(picks)")
