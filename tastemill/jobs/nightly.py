"""Nightly job: ingest new rating files, refresh all recommendations and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.jobs.current_ratings import CURRENT, upsert_current
from tastemill.jobs.saved_models import LISTS as NEIGHBORS
from tastemill.operators.knn import KnnModel
from tastemill.operators.neighbors import (
    DEFAULT_K,
    find_neighbors,
    explode_neighbor_lists,
    update_neighbors,
)
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.operators.recommend import Catalogue, recommend
from tastemill.sources.rating_files import (
    FIELDS,
    NOT_DATA,
    get_accepted_ratings,
    parse_rating_lines,
    materialize_parsed_lines,
    get_rejected_lines,
)
from tastemill.sources.store import Store, Table, latest_by_key

_RECOMMENDATION_FIELDS = "user_id BIGINT, item_id BIGINT, title STRING"
RECOMMENDATIONS = Table(
    "recommendations", f"{_RECOMMENDATION_FIELDS}, rec_rank INT, prediction DOUBLE"
)
CHANGES = Table(
    "changes",
    f"{_RECOMMENDATION_FIELDS}, old_rank INT, new_rank INT, old_prediction DOUBLE, new_prediction DOUBLE",
)
REJECTED_LINES = Table(
    "set_aside", "raw_line STRING, reason STRING", latest_by_key("raw_line", "reason")
)


def run_nightly(
    history_lines: DataFrame, new_lines: DataFrame, movies: DataFrame, store: Store
) -> DataFrame:
    """Run :func:`ingest_and_recommend` on ``new_lines``. A new store is first backfilled from ``history_lines``."""
    catalogue = Catalogue.of(movies)
    if store.version == 0:
        ingest_and_recommend(history_lines, catalogue, store)
    return ingest_and_recommend(new_lines, catalogue, store)


def ingest_and_recommend(
    lines: DataFrame, catalogue: Catalogue, store: Store
) -> DataFrame:
    """Parse ``lines`` (``raw_line, sep``), upsert the ratings and recommend three unseen movies per user.

    Returns every old or new recommendation with its old and new rank and prediction. Added, removed and reranked rows
    are appended to ``CHANGES`` under this run's ``version``, and malformed lines to ``REJECTED_LINES``. All tables are
    updated atomically. The latest rating per user and movie is kept regardless of source file, so reruns are idempotent.
    """
    parsed = materialize_parsed_lines(parse_rating_lines(lines, F.col("sep")))
    old_recs = store.read(RECOMMENDATIONS)
    with store.change() as txn:
        malformed = get_rejected_lines(parsed).filter(f"reason != '{NOT_DATA}'")
        txn.append(REJECTED_LINES, malformed.select("raw_line", "reason").distinct())
        upserted = upsert_current(txn, get_accepted_ratings(parsed).select(*FIELDS))
        profiles = Profiles.of(txn.read_unfolded(CURRENT))
        if store.version == 0:
            neighbors = find_neighbors(profiles)
        else:
            neighbors = update_neighbors(
                explode_neighbor_lists(store.read(NEIGHBORS)), profiles, upserted
            )
        model = KnnModel(profiles, txn.replace(NEIGHBORS, neighbors), DEFAULT_K)
        comparison = _join_old_and_new(
            old_recs, txn.replace(RECOMMENDATIONS, recommend(model, catalogue))
        )
        txn.append(CHANGES, comparison.filter("NOT old_rank <=> new_rank"))
    return comparison


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *PAIR_KEYS, f"{prefix}_title", f"{prefix}_rank", f"{prefix}_prediction"
        )

    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), PAIR_KEYS, "full"
    )
    return joined.selectExpr(
        *PAIR_KEYS,
        "coalesce(new_title, old_title) AS title",
        "old_rank",
        "new_rank",
        "old_prediction",
        "new_prediction",
    )
