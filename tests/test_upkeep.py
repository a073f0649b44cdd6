"""Tests for the command-line jobs that incrementally maintain stored tables."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
from tastemill.operators.ranking import add_running_sums
from tastemill.plans import statistics
from tastemill.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.datasets import NEW_YEAR, write_tables
from tests.settings import configured

ONE_MICROSECOND = timedelta(microseconds=1)


def test_point_in_time_averages_use_ratings_received_strictly_before_request(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 2), (2, 2, 3)],
        new_ratings=[
            (1, 3, 4, NEW_YEAR + 9 * ONE_MICROSECOND, NEW_YEAR),
            (1, 3, 9, None, NEW_YEAR),
        ],
        score_requests=[
            (1, 1, 3, NEW_YEAR),
            (2, 1, 3, NEW_YEAR + ONE_MICROSECOND),
            (3, None, None, NEW_YEAR + ONE_MICROSECOND),
        ],
    )
    assert_same_rows(
        statistics.point_in_time_averages(spark, data_dir),
        [
            (1, 1, 3, 2, 2.5, 1, 2.0, 0, 2.5),
            (2, 1, 3, 3, 3.0, 2, 3.0, 1, 4.0),
            (3, None, None, 3, 3.0, 0, 3.0, 0, 3.0),
        ],
    )


def test_running_sums_accumulate_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "int(id >= 100) AS part", "1L AS n")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 12},
    ):
        running_sums = add_running_sums(df, ["part"], ["id"], ["n"]).select("id", "n")
        assert_same_rows(
            running_sums,
            [(row_id, row_id + 1 - 100 * (row_id >= 100)) for row_id in range(500)],
        )
