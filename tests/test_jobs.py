"""Tests for batch job output and rerun behavior, using the CLI where a job has one."""

from __future__ import annotations

import json

import pytest
from tastemill.jobs import baseline_refresh, neighbor_refresh
from tastemill.operators import predictors
from tastemill.sources.store import Store
from tastemill.sources.tables import read_table
from tests.brute_force import DenseRatingMatrix
from tests.comparing import assert_same_rows
from tests.datasets import NEW_YEAR, make_edge_case_tables, write_tables
from tests.test_worked_example import TEST, TRAIN


def write_ratings(path, rows: list[tuple], separator: str = "\t", line_end: str = "\n"):
    lines = [("user", "movie", "stars"), *rows]
    path.write_bytes(
        "".join(separator.join(map(str, line)) + line_end for line in lines).encode()
    )
    return path


def predict_always_five(train, pairs):
    return pairs.selectExpr("*", "5D AS prediction")


def test_batch_ingestion_is_idempotent(spark, ratings_of, tmp_path):
    batches = {"monday": ratings_of(TRAIN[::2]), "tuesday": ratings_of(TRAIN[1::2])}
    for batch_id in ("monday", "tuesday", "monday"):
        baseline_refresh.ingest_batch(
            batches[batch_id], Store(spark, str(tmp_path)), batch_id
        )
    model = baseline_refresh.load_baseline(Store(spark, str(tmp_path)))
    pairs = ratings_of(TEST)
    assert_same_rows(
        model.predict(pairs), predictors.baseline(ratings_of(TRAIN), pairs)
    )


def test_incremental_neighbor_refresh_matches_full_recompute(
    spark, ratings_of, tmp_path
):
    old_rows = make_edge_case_tables()["ratings"]
    new_rows = [
        (user, item, 1 + (user * item) % 5, NEW_YEAR)
        for user in (2, 3, 100, 301, 700)
        for item in range(1, 12)
    ]
    store = Store(spark, str(tmp_path / "store"))
    for rows in (old_rows, new_rows):
        neighbor_refresh.refresh_neighbors(ratings_of(rows), store, k=4)
    expected = DenseRatingMatrix(
        write_tables(tmp_path, ratings=old_rows + new_rows)
    ).neighbors(4)
    assert_same_rows(neighbor_refresh.read_neighbors(store), expected)

    n_written = store.read_unfolded(neighbor_refresh.NEIGHBORS).count()
    neighbor_refresh.refresh_neighbors(ratings_of(new_rows), store, k=4)
    assert store.read_unfolded(neighbor_refresh.NEIGHBORS).count() == n_written
    with pytest.raises(ValueError):
        neighbor_refresh.refresh_neighbors(ratings_of(new_rows), store, k=5)
