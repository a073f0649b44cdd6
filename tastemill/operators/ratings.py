"""Validation, deduplication, unions and summary statistics for rating tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.dates import utc_date
from tastemill.functions.ratings import (
    STAR_SCALE,
    RatingScale,
    has_ids,
    is_rating_in_range,
)
from tastemill.operators.joins import repartition_if_small, union_all
from tastemill.sources.scratch import materialize

PAIR_KEYS = ["user_id", "item_id"]
# HyperLogLog sketches with 2^14 registers estimate a distinct count with a standard error under 1%.
SKETCH_BITS = 14


def filter_valid_ratings(
    ratings: DataFrame, scale: RatingScale = STAR_SCALE
) -> DataFrame:
    """Return the rows that have both ids and a rating within ``scale``."""
    return ratings.filter(has_ids()).filter(is_rating_in_range(scale))


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a null id or an invalid rating, with a rejection ``reason``."""
    reason = F.when(~has_ids(), "null_id").when(~is_rating_in_range(), "bad_rating")
    return ratings.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_latest_ratings(
    ratings: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = (),
    recency: Sequence[str] = ("rated_at",),
    scale: RatingScale = STAR_SCALE,
) -> DataFrame:
    """Deduplicate to the latest valid rating for each user and movie.

    Keeps the row with the greatest ``recency`` values (nulls sort lowest), breaking ties by the higher
    rating. ``extra_aggs`` are additional aggregates over all of the pair's valid rows.
    """
    latest = F.max(F.struct(*recency, "rating")).alias("winner")
    pairs = (
        filter_valid_ratings(ratings, scale)
        .groupBy(*by, *PAIR_KEYS)
        .agg(latest, *extra_aggs)
    )
    keys = [*by, *PAIR_KEYS]
    extra_cols = pairs.columns[len(by) + len(PAIR_KEYS) + 1 :]
    return pairs.select(
        *keys, *(f"winner.{name}" for name in ("rating", *recency)), *extra_cols
    )


def append_personal_ratings(
    ratings: DataFrame, personal_ratings: DataFrame
) -> DataFrame:
    """Union the valid rows of both tables without deduplicating, tagging each with its ``origin``."""
    return union_all(
        filter_valid_ratings(table).select(
            *PAIR_KEYS, "rating", F.lit(origin).alias("origin")
        )
        for origin, table in (("ratings", ratings), ("personal", personal_ratings))
    )


def audit_ratings(tables: Mapping[str, DataFrame], movies: DataFrame) -> DataFrame:
    """Return data quality metrics per table, including invalid row counts, distinct counts and maximum valid ids."""
    report = movies.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    rows = union_all(
        table.select(F.lit(name).alias("table_name"), *PAIR_KEYS, "rating")
        for name, table in tables.items()
    )
    pairs = repartition_if_small(rows, *PAIR_KEYS).groupBy("table_name", *PAIR_KEYS)
    pairs = materialize(
        pairs.agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_rating_in_range()).alias("n_on_scale"),
        ),
        "cells",
    )
    valid_pairs = pairs.filter(has_ids()).filter("n_on_scale > 0")
    users = valid_pairs.groupBy("table_name", "user_id").agg(
        F.expr("sum(n_on_scale) AS n_rows")
    )
    titled_movies = movies.filter("title IS NOT NULL").selectExpr(
        "item_id", "true AS titled"
    )
    items = (
        valid_pairs.select("table_name", "item_id")
        .distinct()
        .join(titled_movies, "item_id", "left")
    )

    def aggregate_by_table(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("table_name").agg(*map(F.expr, agg_exprs))

    for metrics in (
        aggregate_by_table(
            pairs.withColumn("has_ids", has_ids()),
            "sum(n_rows) AS n_rows",
            "sum(n_rows) FILTER (WHERE NOT has_ids) AS n_null_id",
            "sum(n_rows - n_on_scale) FILTER (WHERE has_ids) AS n_bad_rating",
            "sum(n_on_scale) FILTER (WHERE has_ids) AS n_valid",
            "count_if(has_ids AND n_on_scale > 0) AS n_pairs",
        ),
        aggregate_by_table(
            users,
            "count(*) AS n_users",
            "max(user_id) AS max_user_id",
            "max(n_rows) AS top_user_rows",
        ),
        aggregate_by_table(
            items,
            "count(*) AS n_items",
            "count_if(titled IS NULL) AS n_untitled",
            "max(item_id) AS max_item_id",
        ),
    ):
        report = report.join(metrics, "table_name", "left")
    count_cols = [
        "n_rows",
        "n_null_id",
        "n_bad_rating",
        "n_valid",
        "n_pairs",
        "n_users",
        "n_items",
        "n_untitled",
    ]
    filled = report.fillna(0, [*count_cols, "top_user_rows"])
    return filled.select(
        "table_name", *count_cols, "max_user_id", "max_item_id", "top_user_rows"
    )


def estimate_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Count valid ratings and estimate distinct users, movies and pairs, per UTC month and overall (``'all'``).

    The log is scanned once. The overall row is computed by merging the monthly sketches.
    """
    sketch_exprs = {
        "users": "user_id",
        "items": "item_id",
        "pairs": "xxhash64(user_id, item_id)",
    }
    monthly = (
        filter_valid_ratings(ratings)
        .groupBy(F.trunc(utc_date("rated_at"), "month").alias("month"))
        .agg(
            F.expr("count(*) AS n_ratings"),
            *(
                F.expr(f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
                for name, expr in sketch_exprs.items()
            ),
        )
    )
    label = "if(month IS NULL, 'unknown', format_string('%04d-%02d', year(month), month(month)))"
    periods = monthly.selectExpr(
        f"explode(array({label}, 'all')) AS period", "n_ratings", *sketch_exprs
    )
    default_total = ratings.sparkSession.sql("SELECT 'all' AS period, 0L AS n_ratings")
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.expr("sum(n_ratings) AS n_ratings"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg({name}, true)) AS approx_{name}"
                )
                for name in sketch_exprs
            ),
        )
    )
