"""Queries that evaluate predictors against held-out ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import evaluation, experiments, predictors
from tastemill.operators.baseline import BaselineModel
from tastemill.operators.knn import KnnModel
from tastemill.operators.neighbors import WIDE_K
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import get_latest_ratings, filter_valid_ratings
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import read_table, read_tables


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = read_tables(spark, data_dir, "ratings", "test_ratings")
    return train, filter_valid_ratings(test)


def _compare_baseline_and_knn(
    train: DataFrame, profiles: Profiles, test: DataFrame
) -> DataFrame:
    knn_predictions_df = KnnModel.fit(profiles, WIDE_K).predict(test)
    return evaluation.compute_errors_per_user(
        baseline=predictors.baseline(train, test), knn=knn_predictions_df
    )


def error_summary(
    spark: SparkSession,
    data_dir: str,
    compared: Mapping[str, predictors.Predictor] | None = None,
) -> DataFrame:
    """Summarize test error magnitude and spread for the ``compared`` predictors (default: all seven exact ones)."""
    if compared is None:
        return experiments.compare_exact_predictors(*_load_train_test(spark, data_dir))
    return experiments.compare_predictors(*_load_train_test(spark, data_dir), compared)


def mae_custom_predictor(
    spark: SparkSession,
    data_dir: str,
    predictor: predictors.Predictor = predictors.midpoint_of_means,
) -> DataFrame:
    """Compute the test MAE of ``predictor`` (default: the midpoint of the user and movie means)."""
    return evaluation.evaluate_predictor(predictor, *_load_train_test(spark, data_dir))


def mae_by_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's test MAE, grouped by whether the user and the movie each appear in the training set."""
    train, test = _load_train_test(spark, data_dir)
    scored_df = BaselineModel.fit(train).score(test)
    return evaluation.compute_mae(
        scored_df, "known_user", "known_item", prediction="pred_baseline"
    )


def mae_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MAE of the baseline and kNN (k=300), grouped by the user's rating count."""
    train, test = _load_train_test(spark, data_dir)
    profiles = Profiles.of(train)
    return evaluation.compute_errors_by_activity(
        _compare_baseline_and_knn(train, profiles, test), profiles.users
    )


def predictor_paired_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test across users to check whether kNN (k=300) outperforms the baseline."""
    train, test = _load_train_test(spark, data_dir)
    return evaluation.run_paired_t_test(
        _compare_baseline_and_knn(train, Profiles.of(train), test),
        "mae_baseline",
        "mae_knn",
    )


def knn_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kNN test error and test set coverage for nine neighbourhood sizes."""
    train, test = _load_train_test(spark, data_dir)
    return experiments.sweep_sizes(
        KnnModel.fit(Profiles.of(train), max(experiments.SWEEP_SIZES)), test
    )


def neighbor_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage and test error of three neighbour selection rules at k=10 and k=300."""
    train, test = _load_train_test(spark, data_dir)
    return experiments.compare_rules(Profiles.of(train), test)


def approx_replication_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the number of bins per user trades compute cost against neighbour recall and test error."""
    train, test = _load_train_test(spark, data_dir)
    return experiments.sweep_replication(Profiles.of(train), test)


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four baseline predictors with five-fold cross-validation."""
    return experiments.cross_validate(read_table(spark, data_dir, "ratings"))


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline as if it were refitted at the start of every quarter."""
    return experiments.backtest(read_table(spark, data_dir, "ratings"))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the actual ratings for each half-star bucket of baseline predictions."""
    return evaluation.compute_calibration(
        predictors.baseline(*_load_train_test(spark, data_dir))
    )


def predictor_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predictor's test error and the mean and spread of its run time."""
    return experiments.compare_costs(*_load_train_test(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDCG of kNN (k=300) on each user's held-out movies."""
    train, test = _load_train_test(spark, data_dir)
    return evaluation.compute_ndcg(
        predictors.make_knn_predictor(WIDE_K)(
            train, materialize(get_latest_ratings(test), "held_out")
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the baseline's absolute test error."""
    return evaluation.estimate_error_percentiles(
        predictors.baseline(*_load_train_test(spark, data_dir))
    )


def sampled_cosine_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the MAE of the all-raters cosine predictor from a random 10% sample of the test set."""
    return evaluation.estimate_mae_from_sample(
        predictors.cosine, *_load_train_test(spark, data_dir)
    )
