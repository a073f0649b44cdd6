"""Predictor and model wrappers for rating scales other than the star scale."""

from __future__ import annotations

import pkgutil
from dataclasses import astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame

from tastemill.functions.ratings import STAR_SCALE, RatingScale
from tastemill.operators.any_predictor import (
    FittedPredictor,
    Predictor,
    fit,
    get_import_path,
)
from tastemill.operators.ratings import filter_valid_ratings


@dataclass(frozen=True)
class ScaledPredictor:
    """Wraps a star-scale ``predictor`` to train on and predict ratings on ``scale``."""

    predictor: Predictor
    scale: RatingScale

    def __call__(self, train: DataFrame, pairs: DataFrame) -> DataFrame:
        return _rescale_predictions(
            self.predictor(self._in_stars(train), pairs), self.scale
        )

    def fit(self, train: DataFrame) -> ScaledModel:
        """Fit the wrapped predictor and return a model that predicts on this scale."""
        return ScaledModel(fit(self.predictor, self._in_stars(train)), self.scale)

    def _in_stars(self, train: DataFrame) -> DataFrame:
        return filter_valid_ratings(train, self.scale).withColumn(
            "rating", self.scale.convert("rating", STAR_SCALE)
        )


@dataclass(frozen=True)
class ScaledModel(FittedPredictor):
    """Wraps a star-scale ``model`` to convert its predictions to ``scale``. Ranking is delegated to that model."""

    model: FittedPredictor
    scale: RatingScale

    def predict(self, pairs: DataFrame) -> DataFrame:
        return _rescale_predictions(self.model.predict(pairs), self.scale)

    def answer(self, requests: DataFrame, movies: DataFrame) -> DataFrame:
        return _rescale_predictions(self.model.answer(requests, movies), self.scale)

    def parts(self) -> dict[str, Any]:
        return {
            **self.model.parts(),
            "model_kind": get_import_path(type(self.model)),
            "scale_ends": astuple(self.scale),
        }

    @classmethod
    def from_parts(
        cls, model_kind: str, scale_ends: list[float], **parts: Any
    ) -> ScaledModel:
        return cls(
            pkgutil.resolve_name(model_kind).from_parts(**parts),
            RatingScale(*scale_ends),
        )


def _rescale_predictions(predictions: DataFrame, scale: RatingScale) -> DataFrame:
    return predictions.withColumn("prediction", STAR_SCALE.convert("prediction", scale))
