"""Recommendation explanations: "because you watched"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import rank_key
from tastemill.operators.evaluation import RELEVANCE_THRESHOLD
from tastemill.operators.joins import lookup
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.operators.recommend import filter_titled_movies
from tastemill.operators.similarity import compare_items
from tastemill.sources.scratch import materialize


def add_explanations(
    recs: DataFrame, profiles: Profiles, movies: DataFrame, min_common: int = 3
) -> DataFrame:
    """Annotate each recommendation with the most similar titled movie that the user liked.

    Adds ``because_item_id``, ``because_title``, the user's ``because_rating`` and the movies' ``sim``. These are null
    if no liked movie has a positive similarity and at least ``min_common`` common raters. Each movie pair is compared
    once, regardless of how many users need it.
    """
    recs = materialize(recs, "lists")
    catalogue = filter_titled_movies(movies)
    liked = lookup(
        profiles.entries.filter(f"rating >= {RELEVANCE_THRESHOLD}"),
        catalogue.select("item_id"),
        "item_id",
        "semi",
    )
    liked_items = liked.selectExpr("user_id", "item_id AS other_item_id", "rating")
    candidates = materialize(
        lookup(liked_items, recs.select(*PAIR_KEYS).distinct(), "user_id", "inner"),
        "candidates",
    )
    similar_items = compare_items(candidates, profiles, min_common).filter(
        rank_key("sim") > 0
    )
    best_match = F.min(
        F.struct(-rank_key("sim"), "other_item_id", "rating", "sim")
    ).alias("best")
    explanations = (
        similar_items.groupBy(*PAIR_KEYS)
        .agg(best_match)
        .selectExpr(
            *PAIR_KEYS,
            "best.other_item_id AS because_item_id",
            "best.rating AS because_rating",
            "best.sim",
        )
    )
    titles = catalogue.toDF("because_item_id", "because_title")
    explained = recs.join(
        lookup(materialize(explanations, "reasons"), titles, "because_item_id"),
        PAIR_KEYS,
        "left",
    )
    return explained.select(*recs.columns, *titles.columns, "because_rating", "sim")
