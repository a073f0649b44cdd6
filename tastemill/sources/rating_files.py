"""Delimited rating files with one ``user, movie, rating[, epoch seconds]`` record per line.

Parsing never fails. Every line is returned with its typed fields and a rejection ``reason``, null if it is accepted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import STAR_SCALE, RatingScale, is_rating_in_range
from tastemill.functions.text import as_decimal, as_epoch_time, as_id, split_fields
from tastemill.operators.joins import repartition_if_small
from tastemill.operators.ratings import get_latest_ratings
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Transaction, Store, publish

TAB = "\t"
FIELDS = ("user_id", "item_id", "rating", "rated_at")
# Rejection reason for headers, blank lines and comments, as opposed to malformed ratings.
NOT_DATA = "not_data"


@dataclass(frozen=True)
class IdSpace:
    """The declared user and movie counts. Valid ids range from 1 to each count, inclusive."""

    n_users: int = 10_000_000_000
    n_movies: int = 10_000_000_000

    def holds_row(self) -> Column:
        """Return a predicate that checks whether ``user_id`` and ``item_id`` are in range."""
        return F.expr(
            f"user_id BETWEEN 1 AND {self.n_users} AND item_id BETWEEN 1 AND {self.n_movies}"
        )


def parse_rating_lines(
    lines: DataFrame,
    separator: str | Column = TAB,
    id_space: IdSpace | None = None,
    scale: RatingScale = STAR_SCALE,
) -> DataFrame:
    """Add the ``FIELDS`` parsed from each ``raw_line``, and a ``reason`` naming the first failed validation."""
    split_df = repartition_if_small(lines, "raw_line").withColumn(
        "fields", split_fields(F.col("raw_line"), separator, len(FIELDS))
    )
    parsers = (as_id, as_id, as_decimal, as_epoch_time)
    field_cols = (
        parse(F.get("fields", index)).alias(name)
        for index, (name, parse) in enumerate(zip(FIELDS, parsers))
    )
    # The inline generator blocks predicate pushdown, which would re-parse the line for each downstream filter.
    typed_df = split_df.select(
        *lines.columns,
        F.inline(F.array(F.struct(*field_cols, F.size("fields").alias("n_fields")))),
    )
    reason = (
        F.when(F.isnull("user_id"), NOT_DATA)
        .when(F.col("n_fields") < 3, "missing_field")
        .when(F.isnull("item_id"), "bad_item")
        .when(F.isnull("rating"), "bad_rating")
        .when(~is_rating_in_range(scale), "off_scale")
    )
    if id_space is not None:
        reason = reason.when(~id_space.holds_row(), "outside_id_space")
    return typed_df.select(*lines.columns, *FIELDS, reason.alias("reason"))


def get_accepted_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the ratings that passed validation."""
    return parsed_df.filter("reason IS NULL").drop("raw_line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").drop(*FIELDS)


def materialize_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed lines to a scratch table for reuse, keeping ``raw_line`` only for rejected lines."""
    return materialize(
        parsed_df.withColumn("raw_line", F.expr("if(reason IS NULL, NULL, raw_line)")),
        "parsed",
    )


def quarantine_rejected_lines(parsed_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Publish the rejected lines to ``quarantine_path``, and return the written rows."""
    return publish(get_rejected_lines(parsed_df), quarantine_path)


def write_rating_files(ratings: DataFrame, name: str, txn: Transaction) -> None:
    """Write a dataset as tab-separated rating files within a transaction.

    The store's ``folders`` property maps each dataset to its current directory. Superseded directories are listed by
    :meth:`Store.unused_folders`.
    """
    output_dir = txn.new_folder(f"{name}-files")
    ratings.select(*FIELDS[:-1], F.unix_seconds("rated_at")).write.csv(
        output_dir, sep=TAB
    )
    txn.properties.setdefault("folders", {})[name] = output_dir


def publish_rating_files(
    datasets: Mapping[str, DataFrame], path: str
) -> dict[str, str]:
    """Atomically replace the rating files of several datasets, and return their directories by dataset name."""
    with Store(next(iter(datasets.values())).sparkSession, path).change() as txn:
        for name, ratings in datasets.items():
            write_rating_files(ratings, name, txn)
        return txn.properties["folders"]


def build_matrix_entries(ratings: DataFrame) -> DataFrame:
    """Build a zero-indexed sparse user-by-movie matrix per ``dataset`` from each pair's latest rating."""
    latest_ratings = get_latest_ratings(ratings, by=["dataset"])
    return latest_ratings.selectExpr(
        "dataset", "user_id - 1 AS row_index", "item_id - 1 AS col_index", "rating"
    )
