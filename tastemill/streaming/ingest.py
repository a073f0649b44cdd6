"""Streaming jobs that ingest ratings and maintain running averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.baseline import group_by_entity
from tastemill.operators.ratings import get_latest_ratings, filter_valid_ratings
from tastemill.sources.rating_files import (
    get_accepted_ratings,
    parse_rating_lines,
    get_rejected_lines,
)
from tastemill.sources.store import Transaction, Table, latest_by_key
from tastemill.sources.tables import RATING_SCHEMA
from tastemill.streaming.runner import StreamJob


def _merge_latest_ratings(rows: DataFrame) -> DataFrame:
    return get_latest_ratings(
        rows,
        F.expr("min(first_received_at) AS first_received_at"),
        F.expr("max(version) AS version"),
    )


INGESTED = Table("ratings", f"line_id BIGINT, file_name STRING, {RATING_SCHEMA}")
QUARANTINE = Table(
    "quarantine", "line_id BIGINT, file_name STRING, raw_line STRING, reason STRING"
)
LATEST = Table(
    "latest", f"{RATING_SCHEMA}, first_received_at TIMESTAMP", _merge_latest_ratings
)
AVERAGES = Table(
    "averages",
    "kind STRING, entity_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE",
    latest_by_key("kind", "entity_id"),
)


def ingest_lines(lines: DataFrame) -> StreamJob:
    """Parse each ``line_id, file_name, sep, raw_line`` row and append it to either ``INGESTED`` or ``QUARANTINE``."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        parsed_df = parse_rating_lines(batch_df, F.col("sep")).persist()
        try:
            txn.append(INGESTED, get_accepted_ratings(parsed_df))
            txn.append(QUARANTINE, get_rejected_lines(parsed_df))
        finally:
            parsed_df.unpersist()

    return StreamJob(lines, process_batch)


def track_latest_ratings(feed: DataFrame) -> StreamJob:
    """Upsert the latest rating for each user-item pair into ``LATEST``.

    The table is the only state, so late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            LATEST,
            get_latest_ratings(
                batch_df, F.expr("min(received_at) AS first_received_at")
            ),
        )

    return StreamJob(feed, process_batch)


def track_averages(feed: DataFrame) -> StreamJob:
    """Maintain the global, per-user and per-movie means in ``AVERAGES``. Each batch writes only updated rows."""
    running_averages = group_by_entity(filter_valid_ratings(feed)).agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating")
    )
    return StreamJob(
        running_averages, lambda updates_df, txn: txn.append(AVERAGES, updates_df)
    )
