"""Test that exact deduplication matches a brute-force group-by, regardless of Bloom filter false positives."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastemill.llm.bloom import BLOOM_BYTES
from tastemill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text, sha256
from tests.settings import LARGE_SCALE_CONF, configured


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[sha256(re.sub(r"[ \t-\r]+", " ", text or ""))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), idx == 0, digest)
        for digest, ids in groups.items()
        for idx, doc_id in enumerate(ids)
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        mark_exact_duplicates(odd_docs), brute_force_exact_dedup(EDGE_CASE_ROWS)
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a\tb", "a \n\x0b b", " a b", "\r\na b", "a b ", "A b", "a\xa0b"]
    marked = mark_exact_duplicates(make_documents(spark, list(enumerate(texts))))
    assert_same_rows(
        marked.select("doc_id", "keep_id"), enumerate([0, 0, 0, 3, 3, 5, 6, 7])
    )


@pytest.mark.parametrize("filter_bytes", [2**20, 1_024, 0])
def test_skewed_input_matches_brute_force_for_any_filter_size(spark, filter_bytes):
    rows = [
        (doc_id, make_random_text(doc_id % 3 and doc_id // 2, 5))
        for doc_id in range(3_000, 0, -1)
    ]
    with configured(spark, {**LARGE_SCALE_CONF, BLOOM_BYTES.key: filter_bytes}):
        assert_same_rows(
            mark_exact_duplicates(make_documents(spark, rows)),
            brute_force_exact_dedup(rows),
        )


def test_deduplicated_rows_are_unchanged_and_unique(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes and set(
        collect_rows(deduplicated)
    ) <= set(collect_rows(odd_docs))
    assert_same_rows(
        deduplicated.select("doc_id"),
        [row[:1] for row in brute_force_exact_dedup(EDGE_CASE_ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_non_broadcast_filter_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs
):
    # Add columns whose names collide with the Bloom filter's internal columns.
    docs = odd_docs.withColumns(
        {name: F.lit(name) for name in ("block", "key_hash", "owner", "words", "slice")}
    )
    expected = collect_rows(drop_exact_duplicates(docs))
    with configured(spark, {**LARGE_SCALE_CONF, BLOOM_BYTES.key: 0}):
        deduplicated = drop_exact_duplicates(docs)
        assert deduplicated.dtypes == docs.dtypes
        assert_same_rows(deduplicated, expected)
        assert_same_rows(
            mark_exact_duplicates(docs), brute_force_exact_dedup(EDGE_CASE_ROWS)
        )
        assert (
            mark_exact_duplicates(no_docs).isEmpty()
            and drop_exact_duplicates(no_docs).isEmpty()
        )
