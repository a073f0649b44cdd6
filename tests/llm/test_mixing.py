"""Tests that data mixes are deterministic and meet their per-source targets within the repeat limit."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemill.llm.mixing import (
    Recipe,
    cycling_weights,
    sample_mix,
    named_weights,
    plan_mix,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, split_words

RECIPE = Recipe(cycling_weights(5, 2, 1))


def brute_force_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_valid_plan(plan, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    targets = brute_force_targets(sizes)
    plan_rows = collect_rows(plan)
    expected = [
        (row[0], len(split_words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    for _, size, source_size, target, sampled_size, copies, _ in plan_rows:
        rate = target / max(source_size, 1)
        assert (
            sampled_size == size * copies
            and math.floor(rate) <= copies <= math.ceil(rate) <= 3
        )


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return rows with one dominant source and two sources too small for their weights.

    The last two source names would sort in the wrong order under UTF-16.
    """
    counts = {
        "a": 20,
        "B": 4_000,
        "b": 300,
        "c": 900,
        None: 500,
        "～": 200,
        "\U0001f600": 400,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * (1 + doc_id % 7), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_plan_assigns_source_targets_to_edge_case_rows(odd_docs):
    assert_valid_plan(plan_mix(odd_docs, RECIPE), EDGE_CASE_ROWS)


def test_sampled_source_sizes_are_close_to_targets(spark, skewed_rows, as_if_huge):
    plan = plan_mix(make_documents(spark, skewed_rows), RECIPE)
    assert_valid_plan(plan, skewed_rows)
    totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.expr("sqrt(sum(size * size)) / 2")
    )
    assert all(
        abs(sampled_size - target) <= 3 * max_stddev
        for _, target, sampled_size, max_stddev in totals.collect()
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, skewed_rows):
    docs = make_documents(spark, skewed_rows)
    row_counts = Counter(collect_rows(sample_mix(docs, RECIPE)))
    assert row_counts == Counter(
        collect_rows(sample_mix(docs.repartition(7, "text"), RECIPE))
    )
    assert row_counts != Counter(
        collect_rows(sample_mix(docs, Recipe(RECIPE.weigher, seed=1)))
    )


def test_mix_contains_planned_copies_of_unmodified_rows(odd_docs):
    mixed_df = sample_mix(odd_docs, RECIPE)
    plan_rows = plan_mix(odd_docs, RECIPE).collect()
    assert mixed_df.dtypes == odd_docs.dtypes and set(collect_rows(mixed_df)) <= set(
        collect_rows(odd_docs)
    )
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )


def test_named_weights_exclude_unlisted_sources_even_if_mix_is_below_target(spark):
    docs = make_documents(
        spark,
        [(1, "a b", None, "web"), (2, "c " * 20, None, "spam"), (3, "d", None, None)],
    )
    assert_same_rows(
        sample_mix(docs, Recipe(named_weights({"web": 1}), max_repeats=2)).select(
            "doc_id"
        ),
        [(1,), (1,)],
    )
    with pytest.raises(ValueError, match="negative"):
        sample_mix(docs, Recipe(named_weights({"web": -1})))


def test_empty_input_returns_empty_mix(no_docs):
    assert plan_mix(no_docs, RECIPE).isEmpty() and sample_mix(no_docs, RECIPE).isEmpty()
