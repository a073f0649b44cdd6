"""Test that Bloom filters have no false negatives, have few false positives, and respect their size limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tastemill.llm import bloom as bloom_module
from tastemill.llm.bloom import BLOOM_BYTES, BloomFilter, FilterShape
from tests.comparing import assert_same_rows
from tests.settings import LARGE_SCALE_CONF, configured

NO_BROADCAST = {**LARGE_SCALE_CONF, BLOOM_BYTES.key: 0}


@pytest.fixture(scope="module")
def keys(spark):
    """Return 20,000 distinct keys, with 0-99 duplicated across partitions and 100-199 within a partition."""
    duplicate_ids_expr = (
        "explode(if(id BETWEEN 100 AND 199, array(id, id), array(id))) AS id"
    )
    return (
        spark.range(0, 20_000, 1, 4)
        .selectExpr(duplicate_ids_expr)
        .union(spark.range(100))
    )


def get_flagged_ids(bloom: BloomFilter, df) -> set[int]:
    return set(bloom.split(df, F.xxhash64("id"))[0].toArrow()["id"].to_pylist())


def test_flags_duplicate_keys_with_few_false_positives(keys):
    flagged = get_flagged_ids(BloomFilter.of_repeated(keys, F.xxhash64("id")), keys)
    assert flagged >= set(range(200)) and len(flagged) < 200 + 0.01 * 20_000


def test_flags_present_keys_with_few_false_positives(spark, keys):
    flagged = get_flagged_ids(
        BloomFilter.of_all(keys, F.xxhash64("id")), spark.range(40_000)
    )
    assert flagged >= set(range(20_000)) and len(flagged) < 1.01 * 20_000


@pytest.mark.parametrize("max_bytes", [8_192, 512])
def test_filter_over_broadcast_limit_stays_accurate(spark, keys, max_bytes):
    with configured(spark, {BLOOM_BYTES.key: max_bytes}):
        bloom = BloomFilter.of_repeated(keys, F.xxhash64("id"))
    assert bloom.words is None or bloom.words.value.nbytes <= max_bytes
    flagged = get_flagged_ids(bloom, keys)
    assert flagged >= set(range(200)) and len(flagged) < 200 + 0.01 * 20_000


def test_split_emits_each_row_once_with_many_slices_and_blocks(
    spark, keys, monkeypatch
):
    monkeypatch.setattr(bloom_module, "MAX_SLICE_WORDS", 16)
    monkeypatch.setattr(bloom_module, "BLOCK_ROWS", 1_024)
    probe_df = spark.range(0, 60_000, 1, 4).selectExpr("if(id % 3 = 0, 7, id) AS id")
    with configured(spark, NO_BROADCAST):
        candidates, unmatched = BloomFilter.of_all(keys, F.xxhash64("id")).split(
            probe_df, F.xxhash64("id")
        )
        assert_same_rows(candidates.union(unmatched), probe_df)
        assert (
            unmatched.filter("id < 20000").isEmpty()
            and candidates.filter("id >= 20000").count() < 0.01 * 26_000
        )


def test_non_broadcast_filter_does_not_shuffle_input_rows(spark, keys, capsys):
    with configured(spark, NO_BROADCAST):
        BloomFilter.of_repeated(keys, F.xxhash64("id")).split(keys, F.xxhash64("id"))[
            1
        ].explain()
    [exchange] = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert "hashpartitioning(owner" in exchange


def test_flags_same_rows_when_table_creation_is_denied(
    spark, keys, monkeypatch, caplog
):
    def raise_analysis_exception(*args, **kwargs):
        raise AnalysisException("a refusal that is made up for this test")

    with configured(spark, NO_BROADCAST):
        bloom = BloomFilter.of_repeated(keys, F.xxhash64("id"))
        flagged_with_catalog = get_flagged_ids(bloom, keys)
        monkeypatch.setattr(DataFrameWriter, "saveAsTable", raise_analysis_exception)
        assert get_flagged_ids(bloom, keys) == flagged_with_catalog >= set(range(200))
    assert "cannot create a bucketed table" in caplog.text


def test_coalesces_small_batches_into_blocks(monkeypatch):
    monkeypatch.setattr(bloom_module, "BLOCK_ROWS", 4)
    batches = [
        pa.record_batch({"hash": pa.array(range(n_rows), pa.int64())})
        for n_rows in (1, 0, 3, 2, 0)
    ]
    assert [block.to_pylist() for block in bloom_module._iter_hash_blocks(batches)] == [
        [0, 0, 1, 2],
        [0, 1],
    ]


def test_slices_are_bounded_and_all_used_when_word_count_exceeds_32_bits():
    shape = FilterShape.for_keys(10**11)
    assert (
        shape.slice_words <= bloom_module.MAX_SLICE_WORDS
        and 64 * shape.n_words >= 16 * 10**11
    )
    hashes = pa.array(np.random.default_rng(0).integers(-(2**63), 2**63, 10**6))
    slice_ids, updates = bloom_module._compute_word_updates(hashes, shape)
    assert (
        set(slice_ids) == set(range(shape.n_slices))
        and updates["offset"].max() < shape.slice_words
    )
