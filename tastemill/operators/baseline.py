"""Rating averages, normalised deviations, and the four baseline predictors built on them.

All valid rows are used, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    apply_deviation,
    snap_to_zero,
    normalized_deviation,
    exact_mean,
    safe_divide,
)
from tastemill.operators.joins import fits_broadcast, lookup, quoted
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.sources.scratch import materialize

# Maps each baseline predictor to its output column in ``BaselineModel.score``.
BASELINE_PREDICTION_COLUMNS = {
    "global": "pred_global",
    "user_avg": "pred_user",
    "item_avg": "pred_item",
    "baseline": "pred_baseline",
}


def global_average(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings`` and ``avg_rating``, which is 0 if there are no ratings."""
    return filter_valid_ratings(ratings).selectExpr(
        "count(*) AS n_ratings", "coalesce(avg(rating), 0) AS avg_rating"
    )


def user_averages(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings``, ``avg_rating`` and the population standard deviation ``std_rating`` per user."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_ratings"),
            exact_mean(F.avg("rating"), F.min("rating"), F.max("rating")).alias(
                "avg_rating"
            ),
            F.expr("stddev_pop(rating) AS std_rating"),
        )
    )


def item_averages(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``avg_rating`` per movie."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating"))
    )


def group_by_entity(ratings: DataFrame) -> GroupedData:
    """Group ratings by ``kind`` and ``entity_id`` at three levels in one pass: global, per user and per movie."""
    unpivot_expr = (
        "stack(3, 'global', 0L, 'user', user_id, 'item', item_id) AS (kind, entity_id)"
    )
    return ratings.selectExpr("*", unpivot_expr).groupBy("kind", "entity_id")


def user_means(ratings: DataFrame) -> DataFrame:
    """Materialize each user's ``n_ratings`` and ``user_avg`` as a scratch table."""
    return materialize(
        user_averages(ratings).selectExpr(
            "user_id", "n_ratings", "avg_rating AS user_avg"
        ),
        "means",
    )


def with_deviations(
    ratings: DataFrame, means: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the valid ratings with ``user_avg`` from ``means`` and the deviation ``dev`` (0 if the user has no mean).

    ``counts`` optionally provides the number of valid ratings per ``user_id``.
    """
    joined = lookup(
        filter_valid_ratings(ratings),
        means.select("user_id", "user_avg"),
        "user_id",
        counts=counts,
    )
    return joined.withColumn("dev", normalized_deviation("rating", "user_avg"))


def item_deviations(deviations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ratings that have a ``dev`` column into ``n_ratings``, ``avg_rating`` and ``avg_dev`` per movie."""
    return deviations.groupBy(*by, "item_id").agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("avg(rating) AS avg_rating"),
        snap_to_zero(F.avg("dev")).alias("avg_dev"),
    )


@dataclass(frozen=True)
class BaselineModel:
    """Holds each user's mean rating, and each movie's mean rating and mean deviation.

    The tables can hold several models, keyed by the ``by`` columns. Pairs to score must then have those columns too.
    """

    users: DataFrame
    items: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(cls, ratings: DataFrame) -> BaselineModel:
        """Fit a single model on all valid ratings."""
        users = user_means(ratings)
        return cls(
            users,
            item_deviations(
                with_deviations(ratings, users, users.select("user_id", "n_ratings"))
            ),
        )

    @classmethod
    def fit_many(
        cls, ratings: DataFrame, model_col: str, model_ids: Column, is_train: Column
    ) -> BaselineModel:
        """Fit several models at once, each on a subset of the splits defined by the ``part`` column.

        Fits one model per value in the ``model_ids`` array and stores that value in ``model_col``. ``is_train`` is
        a predicate on that column and ``part``. Each row is joined only once, however many models train on it.
        """
        ratings = filter_valid_ratings(ratings)
        totals = ratings.groupBy("user_id", "part").agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS stars"),
            F.expr("min(rating) AS lowest"),
            F.expr("max(rating) AS highest"),
        )
        train_totals = (
            totals.withColumn("models", model_ids)
            .selectExpr("*", f"explode(models) AS {model_col}")
            .filter(is_train)
        )
        mean = exact_mean(
            F.expr("sum(stars) / sum(n)"), F.min("lowest"), F.max("highest")
        )
        users = train_totals.groupBy(model_col, "user_id").agg(
            F.expr("sum(n) AS n_ratings"), mean.alias("user_avg")
        )
        users = materialize(users, "means")

        means = users.groupBy("user_id").agg(
            F.expr(f"collect_list(struct({model_col}, user_avg)) AS means")
        )
        train = (
            lookup(ratings, means, "user_id")
            .selectExpr("*", "inline(means)")
            .filter(is_train)
        )
        deviations = train.select(
            model_col,
            "item_id",
            "rating",
            normalized_deviation("rating", "user_avg").alias("dev"),
        )
        if not fits_broadcast(ratings):
            # Without repartitioning by movie, every task would hold partial aggregates for all movies in all models.
            deviations = deviations.hint("rebalance", "item_id")
        items = item_deviations(deviations, [model_col])
        return cls(users, materialize(items, "item_means"), (model_col,))

    def materialized(self) -> BaselineModel:
        """Return a materialized copy of the model that can score many batches without rescanning the ratings."""
        return replace(self, items=materialize(self.items, "item_means"))

    def overall(self) -> DataFrame:
        """Return the number of training ratings, ``n_train``, and their mean, ``pred_global``."""
        mean = safe_divide(F.expr("sum(n_ratings * user_avg)"), F.sum("n_ratings"))
        return self.users.groupBy(*self.by).agg(
            F.expr("sum(n_ratings) AS n_train"), mean.alias("pred_global")
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the four ``BASELINE_PREDICTION_COLUMNS``, ``item_dev``, ``known_user`` and ``known_item`` to ``pairs``.

        The mean of an unknown user or movie falls back to the global mean. For an unknown user, the
        baseline prediction is the global mean with no deviation applied.
        """
        users = self.users.select(*self.by, "user_id", "user_avg")
        items = self.items.selectExpr(
            *self.by, "item_id", "avg_rating AS item_avg", "avg_dev"
        )
        joined = lookup(
            lookup(pairs, users, [*self.by, "user_id"]),
            items,
            [*self.by, "item_id"],
            skewed_like=pairs,
        )
        global_means = self.overall().drop("n_train")
        if self.by:
            joined = lookup(joined, materialize(global_means, "overall"), self.by)
        else:
            joined = joined.withColumn("pred_global", global_means.scalar())
        return (
            joined.fillna({"avg_dev": 0.0})
            .withColumn("shifted", apply_deviation("user_avg", "avg_dev"))
            .selectExpr(
                *map(quoted, pairs.columns),
                "user_avg IS NOT NULL AS known_user",
                "item_avg IS NOT NULL AS known_item",
                "avg_dev AS item_dev",
                "pred_global",
                "coalesce(user_avg, pred_global) AS pred_user",
                "coalesce(item_avg, pred_global) AS pred_item",
                "coalesce(shifted, pred_global) AS pred_baseline",
            )
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return ``pairs`` with the baseline ``prediction``: the user's mean, adjusted by the movie's deviation."""
        return self.score(pairs).select(
            *map(quoted, pairs.columns), F.col("pred_baseline").alias("prediction")
        )
