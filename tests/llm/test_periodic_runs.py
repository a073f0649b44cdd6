"""Tests that Lyndon arrays and periodic runs match brute force, and that collapsing removes only the repeats."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.periodic_runs import (
    collapse_runs,
    longest_common_extension,
    find_runs,
    lyndon_array,
)
from tastemill.llm.queries import run_digests
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    sha256,
    split_words,
)


def brute_force_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return the (start, length, period) of each run by checking every period in ascending order."""
    word_ids, period_by_span = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def brute_force_digests(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    remaining_words = remove_repeats(words, runs)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(" ".join(remaining_words)),
        len(words),
        len(words) - len(remaining_words),
    )


def make_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate randomly truncated nested repeats, using a small vocabulary to get adjacent and overlapping runs."""
    if depth == 0:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


def fibonacci_word(length: int) -> list[int]:
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def test_lyndon_array_matches_brute_force_on_all_short_sequences():
    for symbols in (
        symbols for length in range(8) for symbols in product(range(3), repeat=length)
    ):
        expected = [
            next(
                end
                for end in range(start + 1, len(symbols) + 1)
                if symbols[end:] < symbols[start:]
            )
            - start
            for start in range(len(symbols))
        ]
        assert lyndon_array(symbols).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 9), st.integers(3, 4))
def test_runs_match_brute_force_on_random_sequences(symbols, min_length, min_repeats):
    expected = brute_force_runs(symbols, min_length, min_repeats)
    assert find_runs(np.array(symbols, np.int32), min_length, min_repeats) == expected


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(5_000),
        [7] * 5_000,
        [*range(2_000)] * 3,
        [*range(2_000, 0, -1)] * 3,
        ([0] * 999 + [1]) * 5,
    ],
    ids=["fibonacci", "one word", "rising", "falling", "long roots"],
)
def test_runs_match_brute_force_on_adversarial_sequences(symbols):
    assert find_runs(np.array(symbols), 24, 3) == brute_force_runs(symbols) != []


def test_longest_common_extension_stops_at_mismatch_or_end():
    symbols = np.array([1] * 500 + [2] + [1] * 200)
    assert [
        longest_common_extension(symbols, *pair)
        for pair in ((0, 1), (0, 501), (0, 500), (701, 0))
    ] == [499, 200, 0, 0]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (1, 3), (10, 4)])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [
        [
            *make_random_text(doc_id, doc_id % 3).split(),
            *make_nested_repeats(rng),
            *make_random_text(-doc_id, doc_id % 2).split(),
        ]
        for doc_id in range(300)
    ]
    docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    results = collect_rows(collapse_runs(docs, min_length, min_repeats))
    for doc_id, text, n_words, n_dropped, runs in results:
        expected = brute_force_runs(texts[doc_id], min_length, min_repeats)
        assert [tuple(run.values()) for run in runs] == expected
        assert split_words(text) == remove_repeats(texts[doc_id], expected)
        assert n_words == len(texts[doc_id]) == n_dropped + len(split_words(text))
    assert len(results) == len(texts)


def test_runs_are_detected_at_min_length_but_not_below(spark):
    cases = {
        (period, max(24, 3 * period) - shortfall): not shortfall
        for period in range(1, 30)
        for shortfall in (0, 1)
    }
    rows = [
        (period, " ".join(f"w{i % period}" for i in range(length)))
        for period, length in cases
    ]
    actual = collapse_runs(make_documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(runs) = 1"
    )
    assert_same_rows(actual, [(*case, is_run) for case, is_run in cases.items()])


def test_digests_match_brute_force_and_break_ties_by_earliest_run(spark):
    rng = random.Random(0)
    tied_words = ["a", "b"] * 24 + ["c"] * 24
    texts = [
        tied_words,
        tied_words[::-1],
        *(make_nested_repeats(rng) + make_nested_repeats(rng) for _ in range(200)),
    ]
    digests = run_digests(
        make_documents(
            spark, [(doc_id, "\n".join(words)) for doc_id, words in enumerate(texts)]
        )
    )
    assert_same_rows(
        digests,
        [brute_force_digests(doc_id, words) for doc_id, words in enumerate(texts)],
    )
    assert {dtype for name, dtype in digests.dtypes if "sha256" not in name} == {
        "bigint"
    }


def test_digests_match_brute_force_on_edge_cases(odd_docs):
    expected = [
        brute_force_digests(doc_id, split_words(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(run_digests(odd_docs), expected)
    assert set(CLASHING_NAMES) < set(
        collapse_runs(odd_docs, carry=odd_docs.columns).toArrow().column_names
    )


def test_preserves_bytes_outside_repeats(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, string(X'FF') || '\\t\\tb\\n' || repeat('la  li\\n', 12) || 'end ' AS text"
    )
    assert collect_rows(collapse_runs(docs).selectExpr("binary(text)")) == [
        (b"\xff\t\tb\nla  li\nend ",)
    ]


def test_handles_empty_input_and_rejects_min_repeats_below_three(no_docs):
    assert run_digests(no_docs).isEmpty()
    with pytest.raises(ValueError, match="three periods"):
        collapse_runs(no_docs, min_repeats=2)
