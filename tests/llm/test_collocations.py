"""Test that graph-derived phrase counts and collocations match brute force, regardless of partitioning."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.llm import de_bruijn, queries
from tastemill.llm.collocations import mine_collocations, rank_collocations
from tastemill.llm.de_bruijn import RANGE_BYTES, PhraseGraph
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text
from tests.settings import LARGE_SCALE_CONF, configured

SMALL_PARTITION_CONF = {
    **LARGE_SCALE_CONF,
    RANGE_BYTES.key: 300,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
}


def count_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts["und" if lang is None else lang].update(
                    words[start:stop] for stop in stops
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], max_words=5, min_count=100, nested_percent=100, top_k=2_000
) -> list[tuple]:
    results = []
    for lang, freq in count_phrases(rows, max_words).items():
        candidates, scored = {
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        }, []
        nested_pairs = {
            (longer[start:stop], longer)
            for longer in candidates
            for start in range(len(longer))
            for stop in range(start + 2, len(longer) + (start > 0))
        }
        for phrase in candidates - {
            part
            for part, longer in nested_pairs
            if 100 * freq[longer] >= nested_percent * freq[part]
        }:
            splits = [
                (split_idx, freq[phrase[:split_idx]], freq[phrase[split_idx:]])
                for split_idx in range(1, len(phrase))
            ]
            score, split_idx, *part_counts = min(
                (1000 * freq[phrase] * freq[()] // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append(
                (
                    " ".join(phrase),
                    freq[phrase],
                    *part_counts,
                    freq[()],
                    score,
                    split_idx,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


def make_overlapping_phrase_rows(n_rows: int = 300) -> list[tuple]:
    """Generate texts from a tiny vocabulary so that graph paths branch, merge and cycle. A third share a footer."""
    rng = random.Random(n_rows)
    words = ["a", "a", "A", "b", "ab", "É", "é", "\U0001f600", "￮", "a\x01"]
    separators = [" "] * 30 + [*"\t.,;:!?\n\r"]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(words) + rng.choice(separators) for _ in range(doc_id % 50)
            ),
        )
        for doc_id in range(n_rows)
    ]
    footer = f" {make_random_text('footer', 12)}"
    return [
        (
            doc_id,
            text + footer * (doc_id % 3 == 0),
            rng.choice(["xx", "xx", "und", None, ""]),
        )
        for doc_id, text in rows
    ]


def compute_phrase_paths(spark, *texts: str) -> list[tuple]:
    docs = make_documents(spark, [(0, text) for text in texts]).coalesce(1)
    return sorted(
        collect_rows(
            PhraseGraph.of(docs, order=3).paths.select("words", "weight", "n_ends")
        )
    )


def test_repeated_sentence_forms_one_path_and_short_segments_form_edgeless_paths(spark):
    assert compute_phrase_paths(spark, "A b c d e f. x y", "a b  c d e f, z; x y") == [
        ("a b c d e f", 2, 2),
        ("x y", 2, 2),
        ("z", 1, 1),
    ]


def test_paths_split_at_branches_and_segment_boundaries(spark):
    assert compute_phrase_paths(spark, "a b c d e", "a b c d x y") == [
        ("a b c d", 2, 0),
        ("c d e", 1, 1),
        ("c d x y", 1, 1),
    ]
    assert compute_phrase_paths(spark, "a b c d e f", "b c d e") == [
        ("a b c", 1, 0),
        ("b c d e", 2, 1),
        ("d e f", 1, 1),
    ]
    assert compute_phrase_paths(spark, "la " * 1_000) == [("la la la", 998, 1)]


@pytest.mark.parametrize(
    ("order", "min_count", "settings"),
    [
        (5, 1, {}),
        (5, 4, SMALL_PARTITION_CONF),
        (2, 3, SMALL_PARTITION_CONF),
        (8, 2, {}),
    ],
)
def test_phrase_counts_match_brute_force(spark, order, min_count, settings):
    rows = make_overlapping_phrase_rows()
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in count_phrases(rows, order).items()
        for phrase, count in counts.items()
        if count >= min_count
    ]
    with configured(spark, settings):
        assert_same_rows(
            PhraseGraph.of(make_documents(spark, rows), order).phrase_counts(min_count),
            expected,
        )


def test_hot_bigram_is_spread_across_range_partitions(spark):
    rows = [
        (
            doc_id,
            f"of the {make_random_text(doc_id, 1, 'abcdefghijklmnopqrstuvwxyz')}{doc_id}",
            "xx",
        )
        for doc_id in range(6_000)
    ]
    graph = PhraseGraph.of(make_documents(spark, rows))
    with configured(spark, {RANGE_BYTES.key: 3_000}):
        boundaries = graph._range_borders()
        frequent = graph.phrase_counts(5_000).select("phrase", "count")
    assert_same_rows(
        frequent, [("", 18_000), ("of", 6_000), ("the", 6_000), ("of the", 6_000)]
    )
    edges = de_bruijn._WeightedEdges.along(
        graph.paths.toArrow().combine_chunks().to_batches()[0], "xx", 5
    )
    partition_sizes = np.bincount(np.searchsorted(boundaries, edges.keys, "right"))
    assert (
        len(partition_sizes) > 25 and partition_sizes.max() < 2 * partition_sizes.mean()
    )


@pytest.mark.parametrize(
    ("options", "settings"),
    [((5, 3, 100, 2_000), {}), ((4, 2, 60, 25), SMALL_PARTITION_CONF)],
)
def test_collocations_match_brute_force(spark, options, settings):
    rows = make_overlapping_phrase_rows()
    with configured(spark, settings):
        assert_same_rows(
            mine_collocations(make_documents(spark, rows), *options),
            brute_force_collocations(rows, *options),
        )


def test_top_collocations_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_collocations(
        collect_rows(pq.read_table(f"{medium_dir}/documents.parquet"))
    )
    result = queries.top_collocations(spark, medium_dir)
    assert expected and result.columns[:8] == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
    assert_same_rows(result, expected)


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**14 - 1
    left = 10**14
    right = 3 * 10**15 + 1
    n = 9 * 10**15 + 3
    table = {
        "lang": ["xx"] * 4,
        "phrase": ["p q", "p", "q", ""],
        "n_words": [2, 1, 1, 0],
        "count": [a, left, right, n],
    }
    counts = spark.createDataFrame(pa.table(table)).selectExpr(
        "lang", "phrase", "int(n_words)", "count"
    )
    assert collect_rows(rank_collocations(counts, 100, 1)) == [
        ("xx", 1, "p q", a, left, right, n, 2_999, 1)
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        mine_collocations(odd_docs, min_count=2),
        brute_force_collocations(EDGE_CASE_ROWS, min_count=2),
    )


def test_tables_without_words_have_no_collocations(spark, no_docs):
    assert mine_collocations(no_docs).isEmpty()
    assert mine_collocations(
        make_documents(spark, [(1, None), (2, " .,\n")]), min_count=1
    ).isEmpty()
