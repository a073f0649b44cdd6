"""Forward as-of join of prediction requests to subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.dates import is_within_days_after, utc_date
from tastemill.functions.ratings import has_ids
from tastemill.operators.joins import lookup, union_all
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings

FEEDBACK_WINDOW_DAYS = 7


def join_first_feedback(
    requests: DataFrame, ratings: DataFrame, window_days: int = FEEDBACK_WINDOW_DAYS
) -> DataFrame:
    """Inner join each request to the first rating of its user-item pair within ``window_days`` after ``requested_at``.

    Timestamp ties resolve to the highest rating. Requests and ratings are unioned into one timeline
    per pair and day, which avoids joining a request to every rating of its movie.
    """
    timestamped = filter_valid_ratings(ratings).filter("rated_at IS NOT NULL")
    rating_events = timestamped.groupBy(*PAIR_KEYS, "rated_at").agg(
        F.max("rating").alias("rating")
    )
    rating_events = rating_events.select(
        *PAIR_KEYS,
        utc_date("rated_at").alias("day"),
        F.struct("rated_at", "rating").alias("feedback"),
    )
    # Copy each day's first rating into the preceding days' window partitions so that earlier requests can match it.
    first_per_day = rating_events.groupBy(*PAIR_KEYS, "day").agg(
        F.min("feedback").alias("feedback")
    )
    backfilled_events = first_per_day.selectExpr(
        *PAIR_KEYS,
        f"explode(transform(sequence(1, {window_days}), back -> day - back)) AS day",
        "feedback",
    )
    request_events = (
        requests.filter(has_ids())
        .select(*PAIR_KEYS, "requested_at", utc_date("requested_at").alias("day"))
        .distinct()
    )

    latest_first_window = Window.partitionBy(*PAIR_KEYS, "day").orderBy(
        F.coalesce("requested_at", "feedback.rated_at").desc()
    )
    timeline = union_all([rating_events, backfilled_events, request_events]).withColumn(
        "feedback", F.min("feedback").over(latest_first_window)
    )
    next_feedback = timeline.select(
        *PAIR_KEYS, "requested_at", "feedback.rating", "feedback.rated_at"
    )
    matched_feedback = next_feedback.filter(
        is_within_days_after("rated_at", "requested_at", window_days)
    )
    return lookup(requests, matched_feedback, [*PAIR_KEYS, "requested_at"], "inner")
