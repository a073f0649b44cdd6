"""Evaluate predictors against held-out ratings. Every valid test row is counted, including duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    RANK_SCALE_FACTOR,
    absolute_error,
    mean_absolute_error,
    rank_key,
)
from tastemill.operators.any_predictor import get_rating_scale
from tastemill.operators.joins import lookup, split_by_key_match, union_all
from tastemill.operators.predictors import Predictor
from tastemill.operators.ranking import (
    score_desc_order,
    explode_range,
    add_row_numbers,
    top_n_per_group,
)
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.session import GROUP_ROWS
from tastemill.sources.scratch import materialize

PERCENTILES = (25, 50, 75, 90, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Errors within this tolerance of each other count as a tie.
TIE_TOLERANCE = 1e-9
# Minimum rating for a movie to count as liked by a user.
RELEVANCE_THRESHOLD = 4.0


def split_holdout_by_time(
    ratings: DataFrame, test_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out the latest ``1 / test_divisor`` of each user's ratings, rounded down.

    ``ratings`` must have one row per user-item pair. A user's ratings are ordered by ``rated_at`` (nulls first), then
    by ``item_id``. Histories that fit in one task are sorted and counted in a single shuffle; longer ones use a
    distributed sort.
    """
    ratings = materialize(ratings, "current")
    order = [F.desc_nulls_last("rated_at"), F.desc("item_id")]
    rating_counts = ratings.groupBy("user_id").agg(F.expr("count(*) AS n_rated"))
    heavy_users = materialize(
        rating_counts.filter(f"n_rated > {GROUP_ROWS.of(ratings.sparkSession)}"),
        "prolific",
    )
    long_histories, short_histories = split_by_key_match(
        ratings, heavy_users.select("user_id"), "user_id"
    )
    user_window = Window.partitionBy("user_id")
    recency_rank = F.row_number().over(user_window.orderBy(*order)) - 1
    ranked = short_histories.withColumns(
        {"age": recency_rank, "n_rated": F.count("*").over(user_window)}
    )
    if not heavy_users.isEmpty():
        ranked = ranked.unionByName(
            lookup(
                add_row_numbers(long_histories, order, "age", by=["user_id"]),
                heavy_users,
                "user_id",
            )
        )
    split = materialize(
        ranked.select(
            *ratings.columns, F.expr(f"age < n_rated div {test_divisor} AS is_test")
        ),
        "split",
    )
    return split.filter("NOT is_test").drop("is_test"), split.filter("is_test").drop(
        "is_test"
    )


def compute_mae(
    scored: DataFrame, *group_cols: str, prediction: str = "prediction"
) -> DataFrame:
    """Compute ``n_rows`` and ``mae`` from ratings and predictions, overall or grouped by ``group_cols``."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), mean_absolute_error(prediction).alias("mae")
    )


def evaluate_predictor(
    predictor: Predictor, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return ``n_rows`` and ``mae`` for a predictor on the test set."""
    return compute_mae(score_test_set(predictor, train, test))


def score_test_set(
    predictor: Predictor, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return ``rating`` and ``prediction`` for each valid test row.

    The predictor receives the valid training rows and the test pairs, but never the test ratings.
    Evaluating the result raises an error unless every test row has exactly one distinct predicted value.
    """
    train, test = (
        filter_valid_ratings(ratings, get_rating_scale(predictor))
        for ratings in (train, test)
    )
    predictions = predictor(train, test.select(*PAIR_KEYS).distinct())
    prediction_ranges = predictions.groupBy(*PAIR_KEYS).agg(
        F.min("prediction").alias("lowest"), F.max("prediction").alias("highest")
    )
    error_message_sql = "format_string('no single prediction for user %d and item %d', user_id, item_id)"
    prediction_sql = f"if(lowest = highest AND NOT isnan(highest), highest, raise_error({error_message_sql})) AS prediction"
    return lookup(test, prediction_ranges, PAIR_KEYS).selectExpr(
        "rating", prediction_sql
    )


def summarize_errors(
    scored: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the count, sum, mean and population standard deviation of the absolute errors per ``predictor``.

    ``prediction_cols`` maps each predictor name to its prediction column.
    """

    def build_summary_sql(name: str, column: str) -> str:
        metrics = (
            f"coalesce({agg_func}(abs(rating - {column})), 0)"
            for agg_func in ("sum", "avg", "stddev_pop")
        )
        return f"'{name}', count(*), {', '.join(metrics)}"

    stack_args = ", ".join(
        build_summary_sql(name, column) for name, column in prediction_cols.items()
    )
    return scored.selectExpr(
        f"stack({len(prediction_cols)}, {stack_args}) AS (predictor, n_rows, sum_error, mae, std_error)"
    )


def estimate_error_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate absolute error percentiles from a single mergeable sketch. Empty input returns no rows."""
    estimates = F.percentile_approx(
        absolute_error(), [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    summary = scored.agg(
        F.count("*").alias("n_rows"), estimates.alias("abs_error")
    ).filter("n_rows > 0")
    zipped = summary.withColumn("pct", F.lit(list(percentiles))).selectExpr(
        "n_rows", "inline(arrays_zip(pct, abs_error))"
    )
    return zipped.select("pct", "n_rows", "abs_error")


def estimate_mae_from_sample(
    predictor: Predictor,
    train: DataFrame,
    test: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate an expensive predictor's ``mae`` and its standard error from a random sample of the test rows.

    Rows are sampled by hashing their values and their index among duplicates, so the sample is independent of the
    input partitioning.
    """
    test = filter_valid_ratings(test)
    numbered = explode_range(
        test.groupBy(*PAIR_KEYS, "rating").agg(F.expr("count(*) AS n_copies")),
        "n_copies",
        "copy",
    )
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *PAIR_KEYS, "rating", "copy"), 11
    ) / float(2**53)
    sample = materialize(
        numbered.filter(uniform_hash < fraction).select(*PAIR_KEYS, "rating"), "sample"
    )
    errors = predictor(train, sample).select(absolute_error().alias("error"))
    estimate = errors.selectExpr(
        "count(*) AS n_sampled",
        "if(count(*) > 1, avg(error), NULL) AS mae",
        "if(count(*) > 1, stddev_samp(error) / sqrt(count(*)), NULL) AS std_error",
    )
    return estimate.select(test.agg(F.count("*")).scalar().alias("n_rows"), "*")


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean rating, MAE and RMSE per prediction bucket (``half_stars``)."""
    half_stars = F.floor(
        rank_key(F.expr("2 * prediction")) / RANK_SCALE_FACTOR + 0.5
    ).cast("int")
    return scored.groupBy(half_stars.alias("half_stars")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(prediction) AS avg_prediction"),
        F.expr("avg(rating) AS avg_rating"),
        mean_absolute_error().alias("mae"),
        F.expr("sqrt(avg(pow(rating - prediction, 2))) AS rmse"),
    )


def compute_errors_per_user(**scored_by_name: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and one ``mae_<name>`` per input for each user. All inputs must score the same test rows."""
    errors = union_all(
        scored.select("user_id", absolute_error().alias(name))
        for name, scored in scored_by_name.items()
    )
    mae_exprs = (F.avg(name).alias(f"mae_{name}") for name in scored_by_name)
    return errors.groupBy("user_id").agg(
        F.count(next(iter(scored_by_name))).alias("n_rows"), *mae_exprs
    )


def compute_errors_by_activity(user_errors: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_errors_per_user` by ``activity_band`` (``n_items`` rounded down to a power of two)."""
    activity_band = F.expr(
        "coalesce(shiftleft(1L, length(bin(n_items)) - 1), 0) AS activity_band"
    )
    mae_exprs = (
        F.expr(f"sum({name} * n_rows) / sum(n_rows) AS {name}")
        for name in user_errors.columns
        if name.startswith("mae_")
    )
    with_activity = user_errors.join(
        users.select("user_id", "n_items"), "user_id", "left"
    )
    return with_activity.groupBy(activity_band).agg(
        F.expr("count(*) AS n_users"), F.expr("sum(n_rows) AS n_rows"), *mae_exprs
    )


def run_paired_t_test(
    user_errors: DataFrame, control_col: str, challenger_col: str
) -> DataFrame:
    """Run a paired t-test on per-user errors. A positive gain means ``challenger_col`` is lower than ``control_col``."""
    stats = user_errors.selectExpr(
        f"{control_col} - {challenger_col} AS gain"
    ).selectExpr(
        "count(*) AS n_users",
        f"count_if(gain > {TIE_TOLERANCE}) AS n_better",
        f"count_if(gain < -{TIE_TOLERANCE}) AS n_worse",
        f"count_if(abs(gain) <= {TIE_TOLERANCE}) AS n_tied",
        "avg(gain) AS mean_gain",
        "stddev_samp(gain) AS std_gain",
    )
    return stats.selectExpr(
        "*", "try_divide(mean_gain * sqrt(n_users), std_gain) AS t_value"
    )


def compute_ndcg(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute normalized discounted cumulative gain (NDCG) at ``k`` for each user with at least two rows."""
    scored = materialize(scored.select(*PAIR_KEYS, "rating", "prediction"), "scored")

    def compute_dcg(score_col: str, output_col: str) -> DataFrame:
        top_k = top_n_per_group(
            scored, ["user_id"], score_desc_order(score_col, "item_id"), k, "place"
        )
        return top_k.groupBy("user_id").agg(
            F.expr(f"sum(rating / log2(place + 1)) AS {output_col}")
        )

    users = (
        scored.groupBy("user_id")
        .agg(F.expr("count(*) AS n_items"))
        .filter("n_items > 1")
    )
    user_dcg = users.join(compute_dcg("prediction", "reached"), "user_id").join(
        compute_dcg("rating", "possible"), "user_id"
    )
    return user_dcg.selectExpr(
        "user_id", "n_items", "least(reached / possible, 1) AS ndcg"
    )


def get_liked_movies(test: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct test pairs for ``users`` with a rating of at least ``RELEVANCE_THRESHOLD``."""
    liked = (
        filter_valid_ratings(test)
        .filter(f"rating >= {RELEVANCE_THRESHOLD}")
        .select(*PAIR_KEYS)
        .distinct()
    )
    return materialize(
        lookup(liked, users.select("user_id"), "user_id", "semi"), "liked"
    )


def compute_hit_rates(
    liked: DataFrame, n: int, **recommendations: DataFrame
) -> DataFrame:
    """Count the liked movies in each named ``recommender``'s top-``n`` lists, and compute precision and recall."""
    flagged_dfs = [
        df.selectExpr(*PAIR_KEYS, f"true AS in_{name}")
        for name, df in recommendations.items()
    ]
    combined = union_all(
        [liked.selectExpr(*PAIR_KEYS, "true AS is_liked"), *flagged_dfs]
    )
    pairs = combined.groupBy(*PAIR_KEYS).agg(
        *(
            F.expr(f"any({flag}) AS {flag}")
            for flag in combined.columns[len(PAIR_KEYS) :]
        )
    )
    user_hits = (
        pairs.filter("is_liked")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_liked"),
            *(
                F.expr(f"count_if(in_{name}) AS hits_{name}")
                for name in recommendations
            ),
        )
    )

    def build_summary_sql(name: str) -> str:
        metrics = (
            f"sum(hits_{name})",
            f"avg(hits_{name} / {n})",
            f"avg(hits_{name} / n_liked)",
        )
        return f"'{name}', count(*), " + ", ".join(
            f"coalesce({metric}, 0)" for metric in metrics
        )

    columns = f"recommender, n_users, n_hits, precision_at_{n}, recall_at_{n}"
    return user_hits.selectExpr(
        f"stack({len(recommendations)}, {', '.join(map(build_summary_sql, recommendations))}) AS ({columns})"
    )
