"""Fitted models for the user-based collaborative filtering predictors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tastemill.operators.all_raters import predict_from_all_raters
from tastemill.operators.any_predictor import FittedPredictor
from tastemill.operators.knn import KnnModel
from tastemill.operators.profiles import USER_COLUMNS, Profiles
from tastemill.operators.rater_lists import RaterLists
from tastemill.operators.recommend import Catalogue, recommend_for_requests


def get_profile_tables(profiles: Profiles) -> dict[str, DataFrame]:
    """Return the arguments of :meth:`Profiles.from_tables`, to be saved as parts of a fitted model."""
    return {
        "users": profiles.users,
        "entries": profiles.entries.select(*USER_COLUMNS, "item_id", "rating"),
    }


@dataclass(frozen=True)
class AllRatersModel(FittedPredictor):
    """Model that predicts from all raters of a movie, weighted by a similarity ``measure``."""

    profiles: Profiles
    measure: str

    def predict(self, pairs: DataFrame) -> DataFrame:
        return predict_from_all_raters(self.profiles, pairs, self.measure)

    def best_movies(self, query_users: DataFrame, movies: DataFrame) -> DataFrame:
        return RaterLists(self.profiles, self.measure, movies).best_movies(query_users)

    def parts(self) -> dict[str, Any]:
        return {**get_profile_tables(self.profiles), "measure": self.measure}

    @classmethod
    def from_parts(
        cls, users: DataFrame, entries: DataFrame, measure: str
    ) -> AllRatersModel:
        return cls(Profiles.from_tables(users, entries), measure)


@dataclass(frozen=True)
class NearestNeighborsModel(FittedPredictor):
    """Fitted k-NN predictor. ``model_for`` returns the model for the users in a DataFrame, or for all users given None.

    Until it is saved, it searches only for the users in each batch. Saving runs the search once for all users.
    """

    model_for: Callable[[DataFrame | None], KnnModel]

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self.model_for(pairs).predict(pairs)

    def answer(self, requests: DataFrame, movies: DataFrame) -> DataFrame:
        return recommend_for_requests(
            requests, self.model_for(requests), Catalogue.of(movies)
        )

    def parts(self) -> dict[str, Any]:
        model = self.model_for(None)
        return {
            **get_profile_tables(model.profiles),
            "lists": model.lists,
            "k": model.k,
        }

    @classmethod
    def from_parts(
        cls, users: DataFrame, entries: DataFrame, lists: DataFrame, k: int
    ) -> NearestNeighborsModel:
        model = KnnModel(Profiles.from_tables(users, entries), lists, k)
        return cls(lambda _: model)
