"""A person's CSV sheet ``id,title,rating``: the catalogue, with a rating beside the movies they know.

Spark's CSV reader guesses its way through stray quotes, so records are checked and split by pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import (
    as_decimal,
    as_id,
    csv_field,
    is_csv_record,
    trim_field,
)
from tastemill.operators.ratings import filter_valid_ratings

# Default user id assigned to a sheet's ratings.
DEFAULT_OWNER = 944


def _parse_records(lines: DataFrame) -> DataFrame:
    """``line_id, item_id, title, rating`` of the well-formed lines that begin with an id."""
    line = F.col("raw_line")
    records = lines.filter(is_csv_record(line)).select(
        "line_id",
        as_id(csv_field(line, 0)).alias("item_id"),
        trim_field(csv_field(line, 1)).alias("title"),
        as_decimal(csv_field(line, 2)).alias("rating"),
    )
    return records.filter("item_id IS NOT NULL")


def parse_sheet_ratings(lines: DataFrame, user_id: int = DEFAULT_OWNER) -> DataFrame:
    """Return ``user_id, item_id, rating, line_id`` for each line with a rating in the valid range."""
    return filter_valid_ratings(
        _parse_records(lines).selectExpr(
            f"{user_id}L AS user_id", "item_id", "rating", "line_id"
        )
    )


def parse_sheet_titles(lines: DataFrame) -> DataFrame:
    """Return ``item_id, title``, keeping the last non-empty title for each id."""
    titled_records = _parse_records(lines).filter("title != ''")
    return titled_records.groupBy("item_id").agg(
        F.max_by("title", "line_id").alias("title")
    )
