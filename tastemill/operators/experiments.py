"""Model selection experiments: predictor comparisons, parameter sweeps, cross-validation and backtests."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastemill.functions.dates import utc_date
from tastemill.functions.ratings import clip, mean_absolute_error
from tastemill.operators.all_raters import score_from_all_raters
from tastemill.operators.any_predictor import get_rating_scale
from tastemill.operators.baseline import BASELINE_PREDICTION_COLUMNS, BaselineModel
from tastemill.operators.bins import Binning
from tastemill.operators.evaluation import compute_mae, score_test_set, summarize_errors
from tastemill.operators.joins import repartition_if_small, union_all
from tastemill.operators.knn import KnnModel
from tastemill.operators.linear import compute_gram_matrix, weighted_sum_sql
from tastemill.operators.neighbors import DEFAULT_K, WIDE_K
from tastemill.operators.predictors import COMPARISON_PREDICTORS, Predictor
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.operators.refine import recall
from tastemill.operators.rules import COSINE, JACCARD
from tastemill.session import run_concurrently
from tastemill.sources.scratch import materialize

# Default sweep values for the neighbourhood size and the number of bins per user.
SWEEP_SIZES = (10, 30, 50, 100, 200, 300, 400, 800, 943)
SWEEP_REPLICATIONS = (1, 2, 3, 4, 6, 8)


def compare_predictors(
    train: DataFrame, test: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Return test error summary statistics for each named predictor."""

    def summarize_predictor(name: str) -> DataFrame:
        errors = summarize_errors(
            score_test_set(predictors[name], train, test), {"": "prediction"}
        )
        return errors.withColumn("predictor", F.lit(name))

    return union_all(
        run_concurrently(
            train.sparkSession,
            *(partial(summarize_predictor, name) for name in predictors),
        )
    )


def compare_exact_predictors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the :func:`compare_predictors` summary for the seven exact predictors, sharing fitted models."""
    test, profiles = filter_valid_ratings(test), Profiles.of(train)
    baseline_scored, all_raters_scored, knn_scored = run_concurrently(
        train.sparkSession,
        lambda: BaselineModel.fit(train).score(test),
        lambda: score_from_all_raters(profiles, test),
        lambda: KnnModel.fit(profiles).predict(test),
    )
    return union_all(
        [
            summarize_errors(baseline_scored, BASELINE_PREDICTION_COLUMNS),
            summarize_errors(
                all_raters_scored, {"cosine": "pred_cosine", "jaccard": "pred_jaccard"}
            ),
            summarize_errors(knn_scored, {"knn": "prediction"}),
        ]
    )


def sweep_sizes(
    model: KnnModel, test: DataFrame, sizes: Sequence[int] = SWEEP_SIZES
) -> DataFrame:
    """Return the test row count, the count with a neighbour's rating, and ``mae`` per neighbourhood size ``k``."""
    stack_args = ", ".join(
        f"{size}, count(*), count_if(nearest_voter <= {size}), coalesce(avg(abs(rating - prediction_{size})), 0)"
        for size in sizes
    )
    scored = model.predict_by_size(filter_valid_ratings(test), sizes)
    return scored.selectExpr(
        f"stack({len(sizes)}, {stack_args}) AS (k, n_rows, n_reached, mae)"
    )


def compare_rules(
    profiles: Profiles, test: DataFrame, sizes: Sequence[int] = (DEFAULT_K, WIDE_K)
) -> DataFrame:
    """Run :func:`sweep_sizes` for each ``neighbor_rule``: non-zero cosine, positive cosine and Jaccard."""
    fit_tasks = (
        partial(KnnModel.fit, profiles, max(sizes), rule) for rule in (COSINE, JACCARD)
    )
    cosine, jaccard = run_concurrently(test.sparkSession, *fit_tasks)
    models = {
        "cosine": cosine,
        "positive_cosine": cosine.positive_only(),
        "jaccard": jaccard,
    }
    sweeps = run_concurrently(
        test.sparkSession,
        *(partial(sweep_sizes, model, test, sizes) for model in models.values()),
    )
    return union_all(
        sweep.selectExpr(f"'{rule}' AS neighbor_rule", "*")
        for rule, sweep in zip(models, sweeps)
    )


def sweep_replication(
    profiles: Profiles,
    test: DataFrame,
    replications: Sequence[int] = SWEEP_REPLICATIONS,
    n_bins: int = 10,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the bin membership count, recall and ``mae`` of the binned search for each ``replication`` factor."""
    spark, test = test.sparkSession, filter_valid_ratings(test)
    exact_model = KnnModel.fit(profiles, k)

    def evaluate_replication(replication: int) -> Row:
        binning = Binning(n_bins, replication)
        model = KnnModel.fit(profiles, k, binning=binning)
        n_memberships = (
            binning.memberships(profiles.users).select(F.count("*")).scalar()
        )
        metrics = (
            F.lit(replication),
            n_memberships,
            recall(model.lists, exact_model.lists).scalar(),
            "mae",
        )
        return compute_mae(model.predict(test)).select(*metrics).collect()[0]

    rows = run_concurrently(
        spark,
        *(partial(evaluate_replication, replication) for replication in replications),
    )
    return spark.createDataFrame(
        rows, "replication INT, n_memberships BIGINT, recall DOUBLE, mae DOUBLE"
    )


def cross_validate(ratings: DataFrame, n_folds: int = 5) -> DataFrame:
    """Compute the MAE of the four baseline predictors on each ``fold``, training on the other folds.

    A row's fold is the sum of its ids modulo ``n_folds``, so duplicates of a user-item pair always share a fold.
    """
    fold_sql = f"int((pmod(user_id, {n_folds}) + pmod(item_id, {n_folds})) % {n_folds})"
    fold_ratings = repartition_if_small(
        filter_valid_ratings(ratings), "item_id"
    ).selectExpr(*PAIR_KEYS, "rating", f"{fold_sql} AS part")
    model = BaselineModel.fit_many(
        fold_ratings, "fold", F.lit(list(range(n_folds))), F.expr("part != fold")
    )
    return (
        model.score(fold_ratings.withColumnRenamed("part", "fold"))
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                mean_absolute_error(column).alias(column.replace("pred", "mae"))
                for column in BASELINE_PREDICTION_COLUMNS.values()
            ),
        )
    )


def backtest(ratings: DataFrame, period: str = "quarter") -> DataFrame:
    """Compute the baseline MAE for each UTC calendar ``period`` after the first, training on all earlier periods."""
    start_col = f"{period}_start"
    timestamped = repartition_if_small(
        filter_valid_ratings(ratings).filter("rated_at IS NOT NULL"), "item_id"
    )
    period_ratings = materialize(
        timestamped.select(
            *PAIR_KEYS, "rating", F.trunc(utc_date("rated_at"), period).alias("part")
        ),
        "dated",
    )
    # The number of calendar periods is bounded, so they can safely be collected into a single array.
    period_starts = period_ratings.select(F.collect_set("part")).scalar()
    model = BaselineModel.fit_many(
        period_ratings, start_col, period_starts, F.col("part") < F.col(start_col)
    )
    errors = (
        model.score(period_ratings.withColumnRenamed("part", start_col))
        .groupBy(start_col)
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr("count_if(NOT known_user) AS n_cold"),
            mean_absolute_error("pred_baseline").alias("mae"),
        )
    )
    return model.overall().select(start_col, "n_train").join(errors, start_col)


def evaluate_blend(
    train: DataFrame, validation: DataFrame, test: DataFrame
) -> DataFrame:
    """Fit least-squares weights for four predictors on ``validation``, then evaluate the blend on ``test``.

    If the solution is not unique, the minimum-norm weights are used.
    """
    terms = {
        "intercept": "1D",
        "w_user": "pred_user",
        "w_item": "pred_item",
        "w_baseline": "pred_baseline",
        "w_knn": "prediction",
    }
    holdout = union_all(
        filter_valid_ratings(df).selectExpr(
            *PAIR_KEYS, "rating", f"{is_test} AS is_test"
        )
        for is_test, df in ((False, validation), (True, test))
    )
    baseline_scored = materialize(BaselineModel.fit(train).score(holdout), "simple")
    scored = materialize(
        KnnModel.fit(Profiles.of(train)).predict(baseline_scored), "scored"
    )
    gram = compute_gram_matrix(
        scored.filter("NOT is_test"), [*terms.values(), "rating"]
    )
    weights = (
        np.linalg.pinv(gram[:-1, :-1], rcond=1e-12, hermitian=True) @ gram[:-1, -1]
    )
    return scored.filter("is_test").agg(
        F.lit(int(gram[0, 0])).cast("long").alias("n_fit"),
        F.count("*").alias("n_test"),
        *(F.lit(float(weight)).alias(name) for name, weight in zip(terms, weights)),
        mean_absolute_error(
            clip(F.expr(weighted_sum_sql(weights, list(terms.values()))))
        ).alias("test_mae"),
    )


def compare_costs(
    train: DataFrame,
    test: DataFrame,
    predictors: Mapping[str, Predictor] = COMPARISON_PREDICTORS,
    runs: int = 2,
) -> DataFrame:
    """Benchmark each ``predictor``: its ``mae`` and the mean and standard deviation of its runtime in seconds.

    Every run fits and evaluates from the input tables. Predictors run round-robin so that warm-up and
    cluster load affect them equally. Each error is measured on its predictor's own rating scale.
    """
    if runs < 1:
        raise ValueError(f"runs must be at least 1, not {runs}")
    measurements = []
    for _ in range(runs):
        for name, predictor in predictors.items():
            start_time = time.perf_counter()
            n_rows, mae = compute_mae(
                predictor(
                    train, filter_valid_ratings(test, get_rating_scale(predictor))
                )
            ).collect()[0]
            measurements.append((name, n_rows, mae, time.perf_counter() - start_time))
    timings = train.sparkSession.createDataFrame(
        measurements, "predictor STRING, n_rows BIGINT, mae DOUBLE, seconds DOUBLE"
    )
    return timings.groupBy("predictor", "n_rows").agg(
        F.expr("avg(mae) AS mae"),
        F.expr("count(*) AS n_runs"),
        F.expr("avg(seconds) AS mean_seconds"),
        F.expr("stddev_pop(seconds) AS std_seconds"),
    )
