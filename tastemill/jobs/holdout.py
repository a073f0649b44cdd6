"""Split rating files on any rating scale into train and test sets, and report prediction errors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import RatingScale
from tastemill.jobs.reports import ReportFiles, write_report
from tastemill.operators import predictors
from tastemill.operators.evaluation import split_holdout_by_time, compute_mae
from tastemill.operators.ratings import get_latest_ratings
from tastemill.session import run_concurrently
from tastemill.sources.rating_files import publish_rating_files

DEFAULT_PREDICTORS = {
    "baseline": predictors.baseline,
    "knn": predictors.make_knn_predictor(),
}


def run_holdout_evaluation(
    spark: SparkSession,
    data_path: str,
    separator: str,
    scale: RatingScale,
    split_path: str,
    report_path: str,
    predictors_by_name: Mapping[str, predictors.Predictor] = DEFAULT_PREDICTORS,
) -> list[dict[str, Any]]:
    """Hold out the most recent 20% of each user's current ratings and report each predictor's MAE on them.

    The train and test sets are published as rating files at ``split_path``, and the report lists their directories.
    A rerun overwrites both outputs. Errors are in the units of ``scale``.
    """

    def compute_metrics(ratings: DataFrame) -> dict[str, Any]:
        train, test = split_holdout_by_time(get_latest_ratings(ratings, scale=scale))

        def evaluate_predictor(name: str) -> dict[str, Any]:
            n_test, mae = compute_mae(
                predictors.make_scaled_predictor(predictors_by_name[name], scale)(
                    train, test
                )
            ).first()
            return {
                "predictor": name,
                "n_train": train.count(),
                "n_test": n_test,
                "mae": mae,
            }

        publish = partial(
            publish_rating_files, {"train": train, "test": test}, split_path
        )
        folders, *errors = run_concurrently(
            spark,
            publish,
            *(partial(evaluate_predictor, name) for name in predictors_by_name),
        )
        return {"errors": errors, "folders": folders}

    files = ReportFiles({"data": data_path}, separator, report_path, scale=scale)
    return write_report(
        spark,
        "holdout",
        files,
        {**asdict(scale), "split_path": split_path},
        compute_metrics,
    )["errors"]


def read_errors(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the error metrics from a :func:`run_holdout_evaluation` report, one row per predictor."""
    schema = "errors ARRAY<STRUCT<predictor STRING, n_train BIGINT, n_test BIGINT, mae DOUBLE>>"
    return (
        spark.read.schema(schema)
        .json(report_path, multiLine=True)
        .selectExpr("inline(errors)")
    )
