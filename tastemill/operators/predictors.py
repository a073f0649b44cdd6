"""Built-in predictors with a common interface that custom predictors can also implement.

A predictor takes training ratings and a DataFrame of ``user_id, item_id`` pairs, and returns that DataFrame
with an added ``prediction`` column. Null and unknown ids get a fallback prediction, never null.
A predictor may also provide a fitted model (see ``any_predictor``), as all built-in ones do.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RatingScale
from tastemill.operators.all_raters import predict_from_all_raters
from tastemill.operators.any_predictor import Predictor, with_fit
from tastemill.operators.baseline import (
    BaselineModel,
    global_average,
    item_averages,
    user_averages,
)
from tastemill.operators.bins import Binning
from tastemill.operators.factors import FactorModel
from tastemill.operators.formulas import baseline_formula, factor_formula, means_formula
from tastemill.operators.item_knn import SimilarMovies
from tastemill.operators.joins import lookup
from tastemill.operators.knn import KnnModel
from tastemill.operators.neighborhoods import AllRatersModel, NearestNeighborsModel
from tastemill.operators.neighbors import DEFAULT_K, WIDE_K
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.rules import COSINE, SimilarityRule
from tastemill.operators.scales import ScaledPredictor


def _global_mean_expr(train: DataFrame) -> Column:
    return global_average(train).select("avg_rating").scalar()


def _predict_mean_with_fallback(
    train: DataFrame, pairs: DataFrame, means: DataFrame, join_key: str
) -> DataFrame:
    joined = lookup(pairs, means.select(join_key, "avg_rating"), join_key)
    return joined.select(
        *pairs.columns,
        F.coalesce("avg_rating", _global_mean_expr(train)).alias("prediction"),
    )


@with_fit(partial(means_formula, score="{overall}"))
def global_mean(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the global mean rating for every pair."""
    return pairs.withColumn("prediction", _global_mean_expr(train))


@with_fit(partial(means_formula, score="user_avg"))
def user_mean(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean rating, falling back to the global mean."""
    return _predict_mean_with_fallback(train, pairs, user_averages(train), "user_id")


@with_fit(partial(means_formula, score="{item_avg}"))
def item_mean(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the movie's mean rating, falling back to the global mean."""
    return _predict_mean_with_fallback(train, pairs, item_averages(train), "item_id")


@with_fit(baseline_formula)
def baseline(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by the movie's mean deviation with all raters weighted equally."""
    return BaselineModel.fit(train).predict(pairs)


@with_fit(partial(means_formula, score="(user_avg + {item_avg}) / 2"))
def midpoint_of_means(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the average of the user's and the movie's mean ratings. This is an example of a custom predictor."""
    return (
        BaselineModel.fit(train)
        .score(pairs)
        .selectExpr(*pairs.columns, "(pred_user + pred_item) / 2 AS prediction")
    )


@with_fit(lambda train: AllRatersModel(Profiles.of(train), "cosine"))
def cosine(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by all raters' deviations weighted by adjusted cosine similarity."""
    return predict_from_all_raters(Profiles.of(train), pairs, "cosine")


@with_fit(lambda train: AllRatersModel(Profiles.of(train), "jaccard"))
def jaccard(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by all raters' deviations weighted by Jaccard similarity."""
    return predict_from_all_raters(Profiles.of(train), pairs, "jaccard")


@with_fit(lambda train: SimilarMovies.of(Profiles.of(train)))
def item_knn(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean, adjusted by their own deviations on the most similar movies."""
    return SimilarMovies.of(Profiles.of(train)).predict(pairs)


@with_fit(factor_formula)
def factors(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the user's mean plus the movie's bias and the dot product of their latent factor vectors."""
    return FactorModel.fit(Profiles.of(train)).predict(pairs)


def make_knn_predictor(
    k: int = DEFAULT_K, rule: SimilarityRule = COSINE, binning: Binning | None = None
) -> Predictor:
    """Create a predictor that uses the ``k`` nearest neighbours, restricted to shared bins if ``binning`` is set."""

    def fit(train: DataFrame) -> NearestNeighborsModel:
        profiles = Profiles.of(train)
        return NearestNeighborsModel(
            lambda users: KnnModel.fit(profiles, k, rule, users=users, binning=binning)
        )

    @with_fit(fit)
    def predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
        return fit(train).predict(pairs)

    return predict


def make_scaled_predictor(predictor: Predictor, scale: RatingScale) -> Predictor:
    """Wrap ``predictor`` to train on and predict ratings on ``scale`` instead of the star scale."""
    return ScaledPredictor(predictor, scale)


# Predictors benchmarked by default in the cost comparison.
COMPARISON_PREDICTORS: dict[str, Predictor] = {
    "global": global_mean,
    "user_avg": user_mean,
    "item_avg": item_mean,
    "baseline": baseline,
    "cosine": cosine,
    "jaccard": jaccard,
    "knn": make_knn_predictor(),
    "knn_approx": make_knn_predictor(binning=Binning()),
}
# All predictors that can be selected by name from the CLI.
BUILT_IN_PREDICTORS = COMPARISON_PREDICTORS | {
    "midpoint": midpoint_of_means,
    "item_knn": item_knn,
    "knn_wide": make_knn_predictor(WIDE_K),
    "factors": factors,
}
