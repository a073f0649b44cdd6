"""Tests that jobs on large inputs avoid redundant writes and shuffles. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tastemill import session
from tastemill.operators import joins
from tastemill.operators.baseline import BaselineModel
from tastemill.operators.bins import Binning
from tastemill.operators.evaluation import split_holdout_by_time
from tastemill.operators.knn import KnnModel
from tastemill.operators.profiles import Profiles
from tastemill.sources.scratch import scratch_scope
from tastemill.sources.tables import read_tables
from tests.comparing import assert_same_rows
from tests.settings import configured

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class WriteRecorder(dict):
    """Maps the path of each written table to its executed plan and columns."""

    def plans(self, label: str) -> list[str]:
        return [
            plan
            for path, (plan, _) in self.items()
            if Path(path).name.startswith(f"{label}-")
        ]

    def holding(self, *names: str) -> list[Path]:
        return [
            Path(path.removeprefix("file:"))
            for path, (_, columns) in self.items()
            if set(names) <= set(columns)
        ]


@pytest.fixture
def writes(monkeypatch) -> WriteRecorder:
    recorder = WriteRecorder()
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path: str, **options) -> None:
        recorder[path] = get_executed_plan(writer._df), writer._df.columns
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorder


@pytest.fixture
def no_broadcasts(spark):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        yield


@pytest.mark.parametrize("n_chosen", [5, 2_995])
def test_filtering_vectors_to_few_or_nearly_all_users_avoids_shuffle(
    spark, ratings_of, n_chosen
):
    ratings = ratings_of(
        [
            (user, movie, 1 + movie)
            for user in [None, *range(3_000)]
            for movie in range(2)
        ]
    )
    profiles = Profiles.of(ratings)
    with configured(spark, {BROADCAST_THRESHOLD_KEY: 4_000}):
        vectors = profiles.vectors(
            ratings.filter(f"user_id IS NULL OR user_id < {n_chosen}")
        )
        assert "hashpartitioning" not in get_executed_plan(vectors)
    assert_same_rows(vectors, profiles.vectors().filter(f"id < {n_chosen}"))


@pytest.fixture
def scanned(spark, monkeypatch, no_broadcasts):
    """Lower the hot-key threshold and record the join keys and columns of each DataFrame scanned for hot keys."""
    scans, salt_counts = [], joins.salt_counts

    def salt_counts_spy(df, keys, *precomputed_counts):
        if all(counts is None for counts in precomputed_counts):
            scans.append((list(keys), df.columns))
        return salt_counts(df, keys, *precomputed_counts)

    monkeypatch.setattr(joins, "salt_counts", salt_counts_spy)
    with configured(spark, {session.HOT_KEY_ROWS.key: 10}):
        yield scans


def test_rater_counts_remain_readable_after_scratch_scope_exits(
    spark, ratings_of, no_broadcasts
):
    profiles = Profiles.of(ratings_of([(1, 1, 3), (2, 1, 4), (2, 2, 5)]))
    with scratch_scope(spark):
        assert profiles.n_users == 2
    assert_same_rows(profiles.rater_counts(), [(1, 2), (2, 1)])


def test_baseline_detects_hot_users_from_means_table_without_extra_scan(
    ratings_of, scanned
):
    model = BaselineModel.fit(
        ratings_of([(7, movie, 2 + 2 * (movie % 2)) for movie in range(40)])
    )
    assert not scanned and "salt" in get_executed_plan(model.items)
    assert_same_rows(
        model.items.select("item_id", "avg_dev"),
        [(movie, movie % 2 - 0.5) for movie in range(40)],
    )


def test_per_bin_neighbor_lists_are_merged_in_one_shuffle(spark, awkward_dir, writes):
    profiles = Profiles.of(*read_tables(spark, awkward_dir, "ratings"))
    merged = KnnModel.fit(profiles, binning=Binning(n_bins=2, replication=2)).lists
    [plan] = writes.plans("nearest")
    assert plan.partition("InArrow")[0].count("Exchange") == 1
    assert_same_rows(merged, KnnModel.fit(profiles).lists)


def test_holdout_split_uses_distributed_sort_only_for_long_histories(
    spark, ratings_of, writes
):
    lengths = {7: 52, 1: 4, 2: 5, 3: 11, 4: 20}
    ratings = ratings_of(
        [
            (user, movie, 3, None)
            for user, length in lengths.items()
            for movie in range(length)
        ]
    )
    with configured(spark, {session.GROUP_ROWS.key: 20}):
        train, test = split_holdout_by_time(ratings)
    expected = [
        (user, length - 1 - offset)
        for user, length in lengths.items()
        for offset in range(length // 5)
    ]
    assert_same_rows(test.select("user_id", "item_id"), expected)
    assert_same_rows(train.union(test), ratings)
    assert [
        spark.read.parquet(str(path)).count() for path in writes.holding("stamp")
    ] == [52]
