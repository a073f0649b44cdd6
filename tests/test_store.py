"""Tests that store transactions are atomic and scratch tables use the cluster's checkpoint directory."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tastemill.session import BUCKET_BYTES, run_concurrently
from tastemill.sources import store as store_module
from tastemill.sources.files import FileSystem
from tastemill.sources.scratch import (
    IterationScratch,
    materialize,
    scratch_path,
    scratch_scope,
)
from tastemill.sources.store import (
    Store,
    Table,
    latest_by_key,
    publish,
    read_published,
    sum_by_key,
)
from tests.comparing import assert_same_rows
from tests.datasets import corrupt_unmatched_buckets
from tests.settings import configured

PRICES = Table("prices", "id BIGINT, value BIGINT", latest_by_key("id"))
TOTALS = Table("totals", "id BIGINT, value BIGINT", sum_by_key("id"))


def rows(spark, n: int, value: int):
    return spark.range(n).selectExpr("id", f"{value}L AS value")


def test_interrupted_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change("feed", 0) as txn:
        txn.append(PRICES, rows(spark, 1, 10))
    with pytest.raises(KeyboardInterrupt), store.change("feed", 1) as txn:
        txn.append(PRICES, rows(spark, 2, 20))
        txn.append(TOTALS, rows(spark, 2, 20))
        assert_same_rows(txn.read(PRICES), [(0, 20), (1, 20)])
        raise KeyboardInterrupt

    reopened = Store(spark, str(tmp_path))
    assert_same_rows(reopened.read(PRICES), [(0, 10)])
    assert reopened.read(TOTALS).isEmpty() and len(reopened.unused_folders()) == 1
    assert reopened.has_applied("feed", 0) and not reopened.has_applied("feed", 1)


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.change() as txn:
        txn.append(PRICES, rows(spark, 1, 1))
    with pytest.raises(FileExistsError), second_writer.change() as txn:
        txn.append(PRICES, rows(spark, 1, 2))
    assert_same_rows(Store(spark, str(tmp_path)).read(PRICES), [(0, 1)])


def test_compaction_preserves_data_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_EVERY", 2)
    store = Store(spark, str(tmp_path))
    for value in range(1, 6):
        with store.change() as txn:
            for table in (PRICES, TOTALS):
                txn.append(table, rows(spark, 6 - value, value))
    assert_same_rows(store.read(PRICES), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    assert_same_rows(store.read(TOTALS), [(0, 15), (1, 10), (2, 6), (3, 3), (4, 1)])
    assert (
        len({path.rpartition("/")[0] for path in store.read(PRICES).inputFiles()}) == 2
    )


def test_read_matching_prunes_unmatched_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_EVERY", 2)
    store = Store(spark, str(tmp_path))
    table = replace(TOTALS, key=("id",))
    with configured(spark, {BUCKET_BYTES.key: 1_000}):
        for n_rows in (2_000, 2_000, 10):
            with store.change() as txn:
                txn.append(table, rows(spark, n_rows, 1))
    assert corrupt_unmatched_buckets(tmp_path, "id", {5, 1_500}) >= 14
    assert_same_rows(
        store.read_matching(table, spark.sql("VALUES (5), (1500) AS wanted(id)")),
        [(5, 3), (1_500, 2)],
    )


def test_interrupted_replace_json_keeps_previous_version(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise KeyboardInterrupt

    path = str(tmp_path / "report.json")
    fs = FileSystem(spark, str(tmp_path))
    for version in (1, 2):
        fs.replace_json(path, {"version": version})
    monkeypatch.setattr(
        fs,
        "_draft",
        lambda *args, original_draft=fs._draft: crash(original_draft(*args)),
    )
    with pytest.raises(KeyboardInterrupt):
        fs.replace_json(path, {"version": 3})
    assert fs.read_json(path) == {"version": 2} and fs.names_in(str(tmp_path)) == [
        "report.json"
    ]


def test_publish_replaces_result_without_affecting_existing_readers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    previous_snapshot = publish(rows(spark, 2, 1), str(tmp_path))
    publish(spark.sql("SELECT 'another schema' AS note"), str(tmp_path))
    assert_same_rows(read_published(spark, str(tmp_path)), [("another schema",)])
    assert_same_rows(previous_snapshot, [(0, 1), (1, 1)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "numbers")
        )
        assert scoped_df.count() == 3
    path = scoped_df.inputFiles()[0]
    assert not FileSystem(spark, path).exists(path) and unscoped_df.count() == 3


def test_iteration_scratch_keeps_only_tables_from_last_iteration(spark):
    iterations = IterationScratch(spark)
    state = spark.range(3)
    paths = []
    for _ in range(3):
        with iterations.next():
            state = materialize(state.selectExpr("2 * id AS id"), "state")
        paths.append(state.inputFiles()[0])
    assert [FileSystem(spark, path).exists(path) for path in paths] == [
        False,
        False,
        True,
    ]
    assert_same_rows(state, [(0,), (8,), (16,)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "numbers")
