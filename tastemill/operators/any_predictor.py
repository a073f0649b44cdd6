"""A common interface for built-in and custom predictors: fit once, then generate predictions and recommendations.

A plain predictor is a function of training ratings and user-item pairs. Its ranking is a black box, so it has to score
the whole catalogue, in tiles, for every requesting user. It may also expose a ``fit`` function from ratings to a
:class:`FittedPredictor`, which trains only once and can provide a faster top-N implementation; see ``formulas``.
"""

from __future__ import annotations

import math
import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import STAR_SCALE, RatingScale
from tastemill.operators.joins import lookup, lookup_shuffled
from tastemill.operators.ranking import score_desc_order, explode_range, top_n_per_group
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.recommend import (
    LIST_COLUMNS,
    filter_titled_movies,
    get_request_quotas,
)
from tastemill.session import core_count, shuffle_partitions
from tastemill.sources.scratch import materialize

# Target number of users and movies per cross-join tile.
TILE_USERS = 1_000
TILE_MOVIES = 1_000

Predictor = Callable[[DataFrame, DataFrame], DataFrame]


class FittedPredictor(ABC):
    """A trained model. It can be called as a plain predictor, in which case it ignores the training ratings."""

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return ``pairs`` with a non-null ``prediction`` column."""

    def __call__(self, train: DataFrame, pairs: DataFrame) -> DataFrame:
        return self.predict(pairs)

    def fit(self, train: DataFrame) -> Self:
        """Return this model unchanged, as it is already fitted."""
        return self

    def answer(self, requests: DataFrame, movies: DataFrame) -> DataFrame:
        """Return the ``top_n`` titled movies by prediction for each ``request_id``, including movies already seen.

        A null user is treated as an unknown user, and retried requests are deduplicated.
        """
        catalogue = filter_titled_movies(movies)
        quotas = get_request_quotas(requests, catalogue.count())
        user_quotas = materialize(
            quotas.groupBy("user_id").agg(F.max("quota").alias("quota")), "askers"
        )
        recs = self.best_movies(user_quotas, catalogue.select("item_id"))
        recs = lookup(
            recs.select(null_safe_user_key(), "rec_rank", "item_id", "prediction"),
            catalogue,
            "item_id",
        )
        slots = explode_range(quotas, "quota", "slot").select(
            "*", null_safe_user_key(), F.expr("int(slot + 1) AS rec_rank")
        )
        responses = lookup_shuffled(
            materialize(slots, "slots"), recs, ["asker", "rec_rank"]
        )
        return responses.select("request_id", *LIST_COLUMNS)

    def best_movies(self, user_quotas: DataFrame, movies: DataFrame) -> DataFrame:
        """Score all ``movies`` for each ``user_id`` in ``user_quotas`` and apply :func:`top_n_per_user`."""
        n_columns = max(math.ceil(movies.count() / TILE_MOVIES), 1)
        tiles = tiled_cross_join(
            user_quotas,
            movies.withColumn("column", F.pmod(F.hash("item_id"), F.lit(n_columns))),
            n_columns,
        )
        pairs = tiles.selectExpr("user_id", "inline(movies)")
        return top_n_per_user(
            self.predict(pairs), user_quotas.agg(F.max("quota")).first()[0] or 1
        )

    def parts(self) -> dict[str, Any]:
        """Return the state needed by :meth:`from_parts`, as DataFrames and JSON values. Defaults to the attributes."""
        return vars(self)

    @classmethod
    def from_parts(cls, **parts: Any) -> Self:
        """Restore a model from the state returned by :meth:`parts`."""
        return cls(**parts)


@dataclass(frozen=True)
class RefittingPredictor(FittedPredictor):
    """Wraps a plain predictor and its training ratings. It has no learned state, so it refits for every batch."""

    predictor: Predictor
    train: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self.predictor(self.train, pairs)

    def parts(self) -> dict[str, Any]:
        return {"predictor": get_import_path(self.predictor), "train": self.train}

    @classmethod
    def from_parts(cls, predictor: str, train: DataFrame) -> RefittingPredictor:
        return cls(pkgutil.resolve_name(predictor), train)


def get_rating_scale(predictor: Predictor) -> RatingScale:
    """Return the predictor's input and output rating scale: its ``scale`` attribute, defaulting to ``STAR_SCALE``."""
    scale = getattr(predictor, "scale", None)
    return scale if isinstance(scale, RatingScale) else STAR_SCALE


def fit(predictor: Predictor, ratings: DataFrame) -> FittedPredictor:
    """Fit ``predictor`` on the valid ``ratings``, using its own ``fit`` if it has one."""
    train = filter_valid_ratings(ratings, get_rating_scale(predictor))
    return (
        predictor.fit(train)
        if hasattr(predictor, "fit")
        else RefittingPredictor(predictor, train)
    )


def with_fit(
    fit_fn: Callable[[DataFrame], FittedPredictor],
) -> Callable[[Predictor], Predictor]:
    """Return a decorator that attaches ``fit_fn`` to a plain predictor. The fitted model must match its predictions."""

    def decorator(predictor: Predictor) -> Predictor:
        predictor.fit = fit_fn
        return predictor

    return decorator


def fit_and_answer(
    predictor: Predictor, ratings: DataFrame, requests: DataFrame, movies: DataFrame
) -> DataFrame:
    """Fit ``predictor`` on ``ratings`` and return the recommendations from :meth:`FittedPredictor.answer`."""
    return fit(predictor, ratings).answer(requests, movies)


def get_import_path(obj: Any) -> str:
    """Return the ``module:name`` path from which another application can import a class or function."""
    import_path = (
        f"{getattr(obj, '__module__', '')}:{getattr(obj, '__qualname__', '<unnamed>')}"
    )
    if "<" in import_path or import_path.startswith("__main__:"):
        raise ValueError(
            f"{import_path} cannot be saved: define it at the top of a module that can be imported"
        )
    return import_path


def null_safe_user_key() -> Column:
    """Wrap ``user_id`` in a struct for use as a null-safe join key."""
    return F.struct("user_id").alias("asker")


def top_n_per_user(scored: DataFrame, n: int) -> DataFrame:
    """Materialize each user's top ``n`` scored pairs as ``user_id, item_id, prediction, rec_rank``."""
    pairs = scored.select("user_id", "item_id", "prediction")
    return materialize(
        top_n_per_group(
            pairs, ["user_id"], score_desc_order("prediction", "item_id"), n, "rec_rank"
        ),
        "picks",
    )


def tiled_cross_join(
    users: DataFrame, movies: DataFrame, n_columns: int, *block_aggs: Column
) -> DataFrame:
    """Cross join ``users`` with one movie block per ``column``, holding a ``movies`` array and its ``block_aggs``.

    Only packed blocks are shuffled. The caller explodes the arrays it needs, within the task that holds the tile.
    """
    spark = users.sparkSession
    n_rows = max(math.ceil(users.count() / TILE_USERS), 1)
    n_partitions = min(
        n_rows * n_columns, max(shuffle_partitions(spark), core_count(spark))
    )

    def replicate(blocks: DataFrame, axis: str, n_replicas: int) -> DataFrame:
        replicas = blocks.withColumn(
            axis, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
        )
        return replicas.repartition(n_partitions, "row", "column").hint("merge")

    user_blocks = users.groupBy(F.pmod(F.hash("user_id"), F.lit(n_rows)).alias("row"))
    user_blocks = user_blocks.agg(
        F.collect_list(F.struct(*users.columns)).alias("users")
    )
    item_blocks = movies.groupBy(F.col("column").cast("int").alias("column"))
    item_blocks = item_blocks.agg(
        F.collect_list(F.struct(*movies.drop("column").columns)).alias("movies"),
        *block_aggs,
    )
    tiles = replicate(user_blocks, "column", n_columns).join(
        replicate(item_blocks, "row", n_rows), ["row", "column"]
    )
    return tiles.selectExpr("inline(users)", "* EXCEPT (row, column, users)")
