"""Input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "new_ratings": f"{RATING_SCHEMA}, received_at TIMESTAMP",
    "personal_ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE",
    "movies": "item_id BIGINT, title STRING",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP",
    "pair_requests": "request_id BIGINT, user_id BIGINT, other_id BIGINT",
    "recommend_requests": "request_id BIGINT, user_id BIGINT, top_n INT",
    "rating_lines": "line_id BIGINT, dataset STRING, raw_line STRING",
    "dump_lines": "line_id BIGINT, file_name STRING, sep STRING, raw_line STRING",
    "personal_lines": "line_id BIGINT, raw_line STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
