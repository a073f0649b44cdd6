"""Predictors defined by a single SQL expression over user and movie features.

These models need no pair-level join. For recommendation lists, features are joined to users and movies before they
are packed into tiles, so each tile is unpacked, scored and truncated in one task. With an upper bound on the score,
most tiles are pruned before they are built; see ``tiers``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import MAX_RATING, MIN_RATING, EPSILON
from tastemill.operators.any_predictor import FittedPredictor
from tastemill.operators.baseline import BaselineModel
from tastemill.operators.factors import FactorModel
from tastemill.operators.joins import lookup
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.operators.tiers import TieredSearch
from tastemill.sources.scratch import materialize

# Number of movies in each half of the first tier, and the factor by which each subsequent tier grows.
FIRST_TIER_SIZE = 128
TIER_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class FormulaModel(FittedPredictor):
    """A model that evaluates the SQL expression ``score`` over the ``users`` and ``items`` feature tables.

    Each table has one row per ``user_id`` or ``item_id``, and their column names must not overlap. Features of an
    unknown id are null unless set in ``defaults``. ``appeal`` is a non-null expression over movie features.
    ``bound`` is an expression over user features and ``max_appeal`` that must be an upper bound on the score of any
    movie with at most that appeal. Without ``appeal`` and ``bound``, no tiles are pruned.
    """

    users: DataFrame
    items: DataFrame
    score: str
    defaults: Mapping[str, float] = field(default_factory=dict)
    appeal: str = "0"
    bound: str = "NULL"

    def predict(self, pairs: DataFrame) -> DataFrame:
        requests = pairs.select(*PAIR_KEYS, F.struct("*").alias("asked"))
        features = lookup(
            lookup(requests, self.users, "user_id"),
            self.items,
            "item_id",
            skewed_like=pairs,
        )
        return self._with_defaults(features).select("asked.*", self._prediction())

    def best_movies(self, target_users: DataFrame, movies: DataFrame) -> DataFrame:
        user_features = materialize(
            self._with_defaults(lookup(target_users, self.users, "user_id")),
            "asker_figures",
        )
        item_features = self._with_defaults(lookup(movies, self.items, "item_id"))
        item_features = materialize(
            item_features.selectExpr("*", f"double({self.appeal}) AS movie_appeal"),
            "movie_figures",
        )
        search = TieredSearch(
            lambda pairs: pairs.select(*PAIR_KEYS, self._prediction()),
            F.expr(self.bound),
        )
        return search.best_movies(user_features, item_features)

    def _with_defaults(self, features: DataFrame) -> DataFrame:
        fill_cols = (name for name in self.defaults if name in features.columns)
        return features.withColumns(
            {name: F.coalesce(name, F.lit(self.defaults[name])) for name in fill_cols}
        )

    def _prediction(self) -> Column:
        return F.expr(self.score).cast("double").alias("prediction")


def baseline_formula(train: DataFrame) -> FormulaModel:
    """Fit the baseline predictor. Its score increases with the movie's mean deviation, so it is also the upper bound."""
    users, items, global_avg = _compute_means(train)

    def build_score_sql(deviation_col: str) -> str:
        scale_sql = f"if({deviation_col} > 0, {MAX_RATING}D - user_avg, user_avg - {MIN_RATING}D)"
        return f"coalesce(user_avg + {deviation_col} * {scale_sql}, {global_avg!r}D)"

    items = items.select("item_id", "avg_dev")
    return FormulaModel(
        users,
        items,
        build_score_sql("avg_dev"),
        {"avg_dev": 0.0},
        "avg_dev",
        build_score_sql("max_appeal"),
    )


def means_formula(train: DataFrame, score: str) -> FormulaModel:
    """Fit a model from the SQL template ``score`` over ``user_avg``, ``{item_avg}`` and ``{overall}``.

    The score must be non-decreasing in the movie's mean rating.
    """
    users, items, global_avg = _compute_means(train)
    score, bound = (
        score.format(item_avg=name, overall=f"{global_avg!r}D")
        for name in ("item_avg", "max_appeal")
    )
    items = items.selectExpr("item_id", "avg_rating AS item_avg")
    defaults = {"user_avg": global_avg, "item_avg": global_avg}
    return FormulaModel(users, items, score, defaults, "item_avg", bound)


def factor_formula(train: DataFrame) -> FormulaModel:
    """Fit the latent factor model.

    By Cauchy-Schwarz, a movie's bias and factors add at most their norm times the norm of ``(1, user_factors)``.
    """
    model = FactorModel.fit(Profiles.of(train))

    def build_dot_sql(left: str, right: str) -> str:
        return " + ".join(
            f"{left}_factors[{dim}] * {right}_factors[{dim}]"
            for dim in range(model.rank)
        )

    def build_score_sql(offset_sql: str) -> str:
        clipped_sql = (
            f"least(greatest(user_avg + {offset_sql}, {MIN_RATING}D), {MAX_RATING}D)"
        )
        return f"if(user_avg IS NULL, {float(model.global_avg)!r}D, {clipped_sql})"

    return FormulaModel(
        model.users,
        model.items,
        score=build_score_sql(
            f"coalesce(item_bias + {build_dot_sql('user', 'item')}, 0)"
        ),
        appeal=f"coalesce(sqrt(pow(greatest(item_bias, 0), 2) + {build_dot_sql('item', 'item')}), 0)",
        bound=build_score_sql(
            f"max_appeal * sqrt(1 + {build_dot_sql('user', 'user')}) + {EPSILON}"
        ),
    )


def _compute_means(train: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    model = BaselineModel.fit(train).materialized()
    return (
        model.users.select("user_id", "user_avg"),
        model.items,
        model.overall().first().pred_global,
    )
