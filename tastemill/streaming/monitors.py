"""Streaming jobs that monitor movie rating trends and the accuracy of the deployed model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.dates import MICROS_PER_DAY, is_within_days_after, utc_date
from tastemill.functions.ratings import absolute_error, snap_to_zero, has_ids
from tastemill.operators.baseline import BaselineModel, with_deviations
from tastemill.operators.feedback import FEEDBACK_WINDOW_DAYS, join_first_feedback
from tastemill.operators.joins import lookup, repartition_if_small, union_all
from tastemill.operators.ranking import top_n_per_group
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.sources.scratch import materialize
from tastemill.sources.store import (
    Transaction,
    Snapshot,
    Table,
    latest_by_key,
    sum_by_key,
)
from tastemill.streaming.runner import StreamJob

# Daily metrics exclude ratings that arrive more than this many days late.
LATENESS_DAYS = 7
TREND_DAYS = 7


def _keep_earliest_feedback(rows: DataFrame) -> DataFrame:
    return top_n_per_group(
        rows, ["request_id"], ["rated_at", F.desc("rating")], 1, "place"
    )


ITEM_DEVIATIONS = Table(
    "reception",
    "item_id BIGINT, n_ratings BIGINT, n_unknown BIGINT, sum_dev DOUBLE",
    sum_by_key("item_id"),
)
DAILY_ERRORS = Table(
    "daily_errors",
    "rated_day DATE, n_rows BIGINT, n_cold BIGINT, sum_error DOUBLE",
    sum_by_key("rated_day"),
)
ACTIVITY = Table(
    "activity",
    "day DATE, user_id BIGINT, item_id BIGINT, n BIGINT, sum_rating DOUBLE",
    sum_by_key("day", *PAIR_KEYS),
)
TRENDS = Table(
    "trends",
    "window_start DATE, chart_rank INT, item_id BIGINT, n_raters BIGINT, avg_rating DOUBLE",
    latest_by_key("window_start", "chart_rank"),
)
# Each event has either a request_id or a rating. A period is a time bucket as long as the feedback window.
EVENTS = Table(
    "events",
    "request_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, micros BIGINT, period BIGINT",
    key=("period",),
)
FEEDBACK = Table(
    "feedback",
    "request_id BIGINT, user_id BIGINT, item_id BIGINT, prediction DOUBLE, rating DOUBLE, rated_at TIMESTAMP",
    _keep_earliest_feedback,
)


def track_item_deviations(feed: DataFrame, user_means: DataFrame) -> StreamJob:
    """Aggregate, per movie, the deviations of incoming ratings from the static ``user_avg`` in ``user_means``."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        item_totals = (
            with_deviations(batch_df, user_means)
            .groupBy("item_id")
            .agg(
                F.expr("count(*) AS n_ratings"),
                F.expr("count_if(user_avg IS NULL) AS n_unknown"),
                F.expr("sum(dev) AS sum_dev"),
            )
        )
        txn.append(ITEM_DEVIATIONS, item_totals)

    return StreamJob(feed, process_batch)


def read_item_deviations(store: Snapshot) -> DataFrame:
    """Return the running ``n_ratings``, ``n_unknown`` (ratings by users without a mean) and ``avg_dev`` per movie."""
    return (
        store.read(ITEM_DEVIATIONS)
        .withColumn("avg_dev", snap_to_zero(F.expr("sum_dev / n_ratings")))
        .drop("sum_dev")
    )


def track_daily_error(feed: DataFrame, model: BaselineModel) -> StreamJob:
    """Deduplicate the feed and aggregate the model's absolute error by UTC rating date.

    The feed must be ordered by ``received_at``. Deduplication state is kept only while a duplicate could still
    arrive within the allowed lateness.
    """
    on_time_df = _drop_late_ratings(feed)
    # Future-dated rows are included, but must not advance the watermark past rows that have yet to arrive.
    watermarked_df = on_time_df.filter("rated_at <= received_at").withWatermark(
        "rated_at", f"{LATENESS_DAYS + 1} days"
    )
    deduplicated_df = watermarked_df.union(
        on_time_df.filter("rated_at > received_at")
    ).dropDuplicates([*PAIR_KEYS, "rating", "rated_at"])

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        daily_totals = (
            model.score(materialize(batch_df, "batch"))
            .groupBy(utc_date("rated_at").alias("rated_day"))
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count_if(NOT known_user) AS n_cold"),
                F.sum(absolute_error("pred_baseline")).alias("sum_error"),
            )
        )
        txn.append(DAILY_ERRORS, daily_totals)

    return StreamJob(deduplicated_df, process_batch)


def read_daily_errors(store: Snapshot) -> DataFrame:
    """Return the running ``n_rows``, ``n_cold`` (ratings by cold-start users) and ``mae`` per ``rated_day``."""
    return store.read(DAILY_ERRORS).selectExpr(
        "rated_day", "n_rows", "n_cold", "sum_error / n_rows AS mae"
    )


def track_trends(
    feed: DataFrame, n: int = 10, window_days: int = TREND_DAYS
) -> StreamJob:
    """Maintain in ``TRENDS`` the top ``n`` movies by distinct raters for each sliding window of ``window_days``.

    A window starts at every UTC midnight. Each batch recomputes only the affected windows, from their daily activity.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        daily_groups = batch_df.groupBy(utc_date("rated_at").alias("day"), *PAIR_KEYS)
        new_activity = txn.append(
            ACTIVITY,
            daily_groups.agg(
                F.expr("count(*) AS n"), F.expr("sum(rating) AS sum_rating")
            ),
        )
        first_day, last_day = map(
            F.lit, new_activity.select(F.min("day"), F.max("day")).collect()[0]
        )
        window_stats = _compute_window_stats(
            txn.read_unfolded(ACTIVITY),
            F.date_sub(first_day, window_days - 1),
            last_day,
            window_days,
        )
        top_movies = top_n_per_group(
            window_stats,
            ["window_start"],
            [F.desc("n_raters"), "item_id"],
            n,
            "chart_rank",
        )
        txn.append(TRENDS, top_movies)

    return StreamJob(_drop_late_ratings(feed), process_batch)


def _compute_window_stats(
    activity: DataFrame, first_start: Column, last_start: Column, window_days: int
) -> DataFrame:
    """Compute ``n_raters`` and ``avg_rating`` per movie for each window starting between the two dates, inclusive."""
    in_range_df = activity.filter(
        F.col("day").between(first_start, F.date_add(last_start, window_days - 1))
    )
    exploded_df = repartition_if_small(in_range_df, "item_id").selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    windowed_df = exploded_df.withColumn("window_start", F.expr("day - age"))
    affected_df = windowed_df.filter(
        F.col("window_start").between(first_start, last_start)
    )
    return affected_df.groupBy("window_start", "item_id").agg(
        F.expr("count(DISTINCT user_id) AS n_raters"),
        F.expr("sum(sum_rating) / sum(n) AS avg_rating"),
    )


def track_feedback(
    requests: DataFrame,
    feed: DataFrame,
    model: BaselineModel,
    window_days: int = FEEDBACK_WINDOW_DAYS,
) -> StreamJob:
    """Upsert into ``FEEDBACK`` each request's prediction and its user-item pair's first rating within ``window_days``.

    Either side can arrive arbitrarily late, so both are stored in a table instead of stream-stream join state. Each
    batch reads only the stored events for its own pairs, in the same or adjacent periods.
    """
    events = union_all(
        [
            requests.filter(has_ids()).selectExpr(
                "request_id", *PAIR_KEYS, "unix_micros(requested_at) AS micros"
            ),
            filter_valid_ratings(feed).selectExpr(
                *PAIR_KEYS, "rating", "unix_micros(rated_at) AS micros"
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_events = txn.append(
            EVENTS,
            batch_df.selectExpr(
                "*", f"micros div {max(window_days, 1) * MICROS_PER_DAY} AS period"
            ),
        )
        candidate_events = txn.read_matching(
            EVENTS,
            new_events.selectExpr(
                "explode(sequence(period - 1, period + 1)) AS period"
            ),
        )
        matched_events = lookup(
            candidate_events,
            new_events.select(*PAIR_KEYS).distinct(),
            PAIR_KEYS,
            "semi",
        )
        request_events = matched_events.filter("request_id IS NOT NULL").selectExpr(
            "request_id", *PAIR_KEYS, "timestamp_micros(micros) AS requested_at"
        )
        rating_events = matched_events.selectExpr(
            *PAIR_KEYS, "rating", "timestamp_micros(micros) AS rated_at"
        )
        txn.append(
            FEEDBACK,
            model.predict(
                join_first_feedback(request_events, rating_events, window_days)
            ),
        )

    return StreamJob(events.filter("micros IS NOT NULL"), process_batch)


def _drop_late_ratings(feed: DataFrame) -> DataFrame:
    return filter_valid_ratings(feed).filter(
        is_within_days_after("received_at", "rated_at", LATENESS_DAYS)
    )
