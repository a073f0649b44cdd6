"""Incrementally update a stored baseline model from batches of ratings, without refitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    snap_to_zero,
    normalized_deviation,
    exact_mean,
    safe_divide,
)
from tastemill.operators.baseline import BaselineModel, group_by_entity
from tastemill.operators.joins import lookup
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.sources.store import Snapshot, Store, Table, sum_by_key

HISTORY = Table(
    "history",
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, n BIGINT",
    sum_by_key(*PAIR_KEYS, "rating"),
)
TOTALS = Table(
    "totals",
    "kind STRING, entity_id BIGINT, n_ratings BIGINT, sum_rating DOUBLE, sum_dev DOUBLE",
    sum_by_key("kind", "entity_id"),
)


def ingest_batch(ratings: DataFrame, store: Store, batch_id: str) -> None:
    """Add a batch of ratings to the model, skipping it if ``batch_id`` was already applied.

    New ratings change a user's mean, and therefore the deviations of all that user's earlier ratings.
    The deltas applied to the totals depend only on the users in the batch.
    """
    if store.has_applied(batch_id):
        return
    with store.change(batch_id) as txn:
        rating_counts = (
            filter_valid_ratings(ratings)
            .groupBy(*PAIR_KEYS, "rating")
            .agg(F.expr("count(*) AS n"))
        )
        incoming = txn.append(HISTORY, rating_counts)
        existing = lookup(
            store.read_unfolded(HISTORY),
            incoming.select("user_id").distinct(),
            "user_id",
            "semi",
        )
        combined = incoming.selectExpr("*", "0L AS n_before").unionByName(
            existing.selectExpr("*", "n AS n_before")
        )
        txn.append(TOTALS, _compute_total_deltas(combined))


def read_model_stats(store: Snapshot) -> DataFrame:
    """Return the global, per-user and per-movie rating counts and means, plus each movie's ``avg_dev``."""
    default_global_row = store.spark.sql("SELECT 'global', 0L, 0L, 0D, 0D, 0L")
    totals = TOTALS.fold(
        store.read_unfolded(TOTALS)
        .selectExpr("*", "0L AS version")
        .union(default_global_row)
    )
    avg_dev = F.when(
        F.col("kind") == "item", snap_to_zero(safe_divide("sum_dev", "n_ratings"))
    )
    return totals.select(
        "kind",
        "entity_id",
        "n_ratings",
        safe_divide("sum_rating", "n_ratings").alias("avg_rating"),
        avg_dev.alias("avg_dev"),
    )


def load_baseline(store: Snapshot) -> BaselineModel:
    """Load the stored baseline model for prediction."""
    stats = read_model_stats(store)
    return BaselineModel(
        stats.filter("kind = 'user'").selectExpr(
            "entity_id AS user_id", "n_ratings", "avg_rating AS user_avg"
        ),
        stats.filter("kind = 'item'").selectExpr(
            "entity_id AS item_id", "n_ratings", "avg_rating", "avg_dev"
        ),
    )


def _compute_total_deltas(rating_counts: DataFrame) -> DataFrame:
    """Compute deltas to the totals from each rating's current count ``n`` and previous count ``n_before``."""

    def weighted_mean(count_col: str) -> Column:
        rating = F.when(F.col(count_col) > 0, F.col("rating"))
        return exact_mean(
            safe_divide(F.expr(f"sum({count_col} * rating)"), F.sum(count_col)),
            F.min(rating),
            F.max(rating),
        )

    means = rating_counts.groupBy("user_id").agg(
        weighted_mean("n").alias("mean"), weighted_mean("n_before").alias("mean_before")
    )
    deviations = lookup(rating_counts, means, "user_id").withColumns(
        {
            "dev": normalized_deviation("rating", "mean"),
            "dev_before": normalized_deviation("rating", "mean_before"),
        }
    )
    return group_by_entity(deviations).agg(
        F.expr("sum(n - n_before) AS n_ratings"),
        F.expr("sum((n - n_before) * rating) AS sum_rating"),
        F.expr("sum(n * dev - n_before * dev_before) AS sum_dev"),
    )
