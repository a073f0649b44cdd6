"""Queries for rating averages and deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.baseline_refresh import ingest_batch, read_model_stats
from tastemill.operators import baseline
from tastemill.operators.as_of import averages_as_of
from tastemill.operators.charts import top_rated
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS, estimate_monthly_activity
from tastemill.sources.scratch import scratch_path
from tastemill.sources.store import Store
from tastemill.sources.tables import read_table, read_tables


def global_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all training ratings."""
    return baseline.global_average(read_table(spark, data_dir, "ratings"))


def user_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of each user's ratings."""
    return baseline.user_averages(read_table(spark, data_dir, "ratings"))


def item_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of each movie's ratings."""
    return baseline.item_averages(read_table(spark, data_dir, "ratings"))


def normalized_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's deviation from the user's mean, normalized to [-1, 1]."""
    ratings = read_table(spark, data_dir, "ratings")
    return baseline.with_deviations(ratings, baseline.user_means(ratings)).select(
        *PAIR_KEYS, "rating", "user_avg", "dev"
    )


def item_avg_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average normalized deviation from its raters' means."""
    return baseline.BaselineModel.fit(
        read_table(spark, data_dir, "ratings")
    ).items.drop("avg_rating")


def unit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviations of each user's latest ratings, L2-normalized for cosine similarity."""
    return Profiles.of(read_table(spark, data_dir, "ratings")).entries.select(
        *PAIR_KEYS, "dev", "user_norm", "unit_dev"
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated movies as recommendations for cold-start users."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return top_rated(Profiles.of(ratings), movies)


def approx_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, per month and overall, for capacity planning."""
    return estimate_monthly_activity(read_table(spark, data_dir, "ratings"))


def refresh_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored baseline model with the new ratings and return its statistics."""
    store = Store(spark, scratch_path(spark, "baseline"))
    for table_name in ("ratings", "new_ratings"):
        ingest_batch(read_table(spark, data_dir, table_name), store, table_name)
    return read_model_stats(store)


def point_in_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global, user and movie mean ratings as of each request's timestamp."""
    return averages_as_of(
        *read_tables(spark, data_dir, "score_requests", "ratings", "new_ratings")
    )
