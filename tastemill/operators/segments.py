"""Cluster users into segments by their ratings, without pairwise comparisons."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.totals import scaled
from tastemill.operators.joins import union_all
from tastemill.operators.linear import compute_gram_matrix, weighted_sum_sql
from tastemill.operators.profiles import Profiles
from tastemill.operators.ranking import add_row_numbers
from tastemill.operators.totals import SparseRows, build_user_and_movie_matrices
from tastemill.sources.scratch import IterationScratch, materialize

EMBEDDING_COLUMNS = [f"axis_{dim}" for dim in range(6)]
POWER_ITERATIONS = 2
KMEANS_ITERATIONS = 10
# Points and centroids lie in the unit ball, so this exceeds any real squared distance.
SENTINEL_DISTANCE = 5


def cluster_users(
    profiles: Profiles, n_bins: int = 10, max_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Assign each user a ``bin_id`` by k-means on user embeddings, with at most ``max_share`` of users per bin.

    When a bin exceeds its capacity, its farthest members move to their next-nearest centroid with spare capacity.
    Users whose ratings are all equal have no embedding and rank last in every bin. A ``max_share`` below an even
    split is raised to an even split.
    """
    if n_bins < 2:
        raise ValueError(f"at least two bins are needed, not {n_bins}")
    rounded_cols = (f"round({axis}, 9) AS {axis}" for axis in EMBEDDING_COLUMNS)
    points = materialize(
        compute_user_embeddings(profiles, seed).selectExpr("user_id", *rounded_cols),
        "points",
    )
    distances = points.selectExpr(
        "user_id",
        f"{_squared_distances_sql(_fit_centroids(points, n_bins, seed))} AS distances",
    )
    fallback_sql = f"transform(sequence(1, {n_bins}), bin -> {SENTINEL_DISTANCE} + abs(xxhash64({seed}, bin, user_id) / pow(2, 63)))"
    all_users = profiles.users.join(distances, "user_id", "left")
    capacity = max(
        math.floor(max_share * profiles.n_users),
        math.ceil(profiles.n_users / n_bins),
        1,
    )
    return _assign_bins_with_capacity(
        all_users.selectExpr(
            "user_id", f"coalesce(distances, {fallback_sql}) AS distances"
        ),
        [capacity] * n_bins,
    )


def compute_user_embeddings(profiles: Profiles, seed: int = 0) -> DataFrame:
    """Embed users as unit vectors in ``EMBEDDING_COLUMNS``, along the principal directions of their rating deviations.

    Uses subspace iteration: a random projection of the users is alternately multiplied by the movie and user matrices.
    """
    entries = profiles.entries.filter("unit_dev != 0").select(
        "user_id", "item_id", "unit_dev"
    )
    user_matrix, movie_matrix = build_user_and_movie_matrices(
        entries, "unit_dev", profiles.extent
    )

    def multiply(matrix: SparseRows, vectors: DataFrame, id_col: str) -> DataFrame:
        return materialize(
            matrix.totals(vectors, scaled, len(EMBEDDING_COLUMNS)).toDF(
                id_col, *EMBEDDING_COLUMNS
            ),
            "embedding",
        )

    random_signs = (
        f"sign(xxhash64({seed}, '{axis}', item_id)) AS {axis}"
        for axis in EMBEDDING_COLUMNS
    )
    sums = (F.expr(f"sum(unit_dev * {axis}) AS {axis}") for axis in EMBEDDING_COLUMNS)
    users = materialize(
        entries.selectExpr("*", *random_signs).groupBy("user_id").agg(*sums),
        "embedding",
    )
    scratch = IterationScratch(entries.sparkSession)
    for _ in range(POWER_ITERATIONS):
        with scratch.next():
            items = multiply(movie_matrix, _whiten(users), "item_id")
            users = multiply(user_matrix, items, "user_id")
    return _whiten(users, centred=True)


def _whiten(users: DataFrame, centred: bool = False) -> DataFrame:
    """Whiten the embeddings to uncorrelated, equally scaled axes of the same subspace, then L2-normalise each user."""
    moments = compute_gram_matrix(users, ["1D", *EMBEDDING_COLUMNS])
    moments /= max(moments[0, 0], 1.0)
    centre = moments[0, 1:] * centred
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] - np.outer(centre, centre)
    )
    whitening_matrix = eigenvectors / np.sqrt(
        np.maximum(eigenvalues, 1e-9 * eigenvalues.max(initial=1e-9))
    )
    shifted_cols = [
        f"{axis} - ({offset:.17e})" for axis, offset in zip(EMBEDDING_COLUMNS, centre)
    ]
    whitened = users.selectExpr(
        "user_id",
        *(
            f"{weighted_sum_sql(weights, shifted_cols)} AS {axis}"
            for axis, weights in zip(EMBEDDING_COLUMNS, whitening_matrix.T)
        ),
    )
    squared_norm_sql = " + ".join(f"{axis} * {axis}" for axis in EMBEDDING_COLUMNS)
    with_norm = whitened.selectExpr(
        "*", f"greatest(sqrt({squared_norm_sql}), 1e-12) AS length"
    )
    return with_norm.selectExpr(
        "user_id", *(f"{axis} / length AS {axis}" for axis in EMBEDDING_COLUMNS)
    )


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build the SQL expression for the array of a point's squared distances to ``centroids``."""
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({coord:.17e}), 2)"
            for axis, coord in zip(EMBEDDING_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(f'round({expr}, 9)' for expr in distance_exprs)})"


def _fit_centroids(points: DataFrame, n_bins: int, seed: int) -> np.ndarray:
    """Run Lloyd's algorithm from the distinct points with the lowest user id hashes. Only centroids are collected."""
    hashed_points = points.groupBy(*EMBEDDING_COLUMNS).agg(
        F.min(F.xxhash64(F.lit(seed), "user_id")).alias("lot")
    )
    centroids = np.zeros((n_bins, len(EMBEDDING_COLUMNS)))
    for bin_id, point in enumerate(
        hashed_points.orderBy("lot").limit(n_bins).drop("lot").collect()
    ):
        centroids[bin_id] = point
    for _ in range(KMEANS_ITERATIONS):
        with_distances = points.withColumn(
            "distances", F.expr(_squared_distances_sql(centroids))
        )
        nearest_bin = F.expr("array_position(distances, array_min(distances)) - 1")
        for bin_id, *mean in (
            with_distances.groupBy(nearest_bin).avg(*EMBEDDING_COLUMNS).collect()
        ):
            centroids[bin_id] = mean
    return centroids


def _assign_bins_with_capacity(unassigned: DataFrame, room: list[int]) -> DataFrame:
    """Assign each user to the nearest bin with remaining capacity (``room``), closest users first.

    Every iteration except the last fills at least one bin.
    """
    assigned = []
    while True:
        open_bins = (
            f"(distances[{bin_id}] AS distance, {bin_id} AS bin_id)"
            for bin_id, capacity in enumerate(room)
            if capacity
        )
        proposed = unassigned.selectExpr(
            "user_id",
            "distances",
            f"inline(array(array_min(array({', '.join(open_bins)}))))",
        )
        bin_counts = dict(proposed.groupBy("bin_id").count().collect())
        if all(count <= room[bin_id] for bin_id, count in bin_counts.items()):
            return materialize(
                union_all([*assigned, proposed]).select("user_id", "bin_id"), "segments"
            )
        ranked = add_row_numbers(
            proposed, ["distance", "user_id"], "place", by=["bin_id"]
        )
        within_capacity = F.col("place") < F.lit(room)[F.col("bin_id")]
        assigned.append(ranked.filter(within_capacity))
        unassigned = ranked.filter(~within_capacity)
        room = [
            max(capacity - bin_counts.get(bin_id, 0), 0)
            for bin_id, capacity in enumerate(room)
        ]
