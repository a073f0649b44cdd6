"""Tests that quality metrics match brute force, and that rule ordering and short-circuiting do not affect results."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tastemill.llm import quality_rules, queries
from tastemill.llm.quality_rules import RULES, Cascade, Rule, profile_rules
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    split_words,
)


def brute_force_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_brute_force_on_edge_cases(odd_docs):
    report = Cascade.fit(odd_docs).report(odd_docs)
    assert_same_rows(
        report.drop("kept"),
        [
            (doc_id, *brute_force_quality_metrics(text))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )


def test_metrics_match_brute_force_on_overlapping_repeats(spark):
    rng = random.Random(1)
    fragments = [
        word + separator
        for word in ("a", "a", "<b|")
        for separator in (" ", " ", "\n", "\r\n", " \n \n")
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(400)
    ]
    report = Cascade(RULES).report(make_documents(spark, rows))
    assert_same_rows(
        report.drop("kept"),
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_only_its_target_document(spark):
    # The low-quality examples are synthetic.
    texts = {
        "too_short": make_random_text(1, 19),
        "repeated_passages": f"{make_random_text(2, 16)} {make_random_text(3, 68)} {make_random_text(2, 16)}",
        "many_symbols": make_random_text(4, 50).replace(" ", " | "),
        "repeated_lines": "\nhome\nmenu\nlogin\n".join(
            make_random_text(seed, 9) for seed in range(9)
        ),
        "overlong_words": " ".join(
            make_random_text(seed, 10).replace(" ", "") for seed in range(30)
        ),
        "keyword_stuffing": " buy now ".join(
            make_random_text(seed, 2) for seed in range(20)
        ),
        "at the limits": f"{make_random_text(5, 15)} {make_random_text(6, 70)} {make_random_text(5, 15)}",
        "clean": make_random_text(7, 20),
    }
    docs = make_documents(spark, [(0, text, name) for name, text in texts.items()])
    for rule in RULES:
        assert set(texts) - {
            row.lang for row in Cascade((rule,)).keep(docs).collect()
        } == {rule.name}


def test_filter_is_independent_of_rule_order_and_leaves_rows_unmodified(odd_docs):
    expected = Cascade(RULES).report(odd_docs).filter("kept").select("doc_id")
    for rules in (RULES, RULES[::-1]):
        filtered_df = Cascade(rules).keep(odd_docs)
        assert filtered_df.dtypes == odd_docs.dtypes and set(
            collect_rows(filtered_df)
        ) < set(collect_rows(odd_docs))
        assert_same_rows(filtered_df.select("doc_id"), expected)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, f"{make_random_text(doc_id, 300 + 100 * (doc_id % 2))} " * 3)
            for doc_id in range(600)
        ],
    )
    noop_rule = Rule("never", lambda metrics: metrics["n_words"] < 0)
    costly_rule = Rule("costly", lambda metrics: metrics["n_repeat_words"] > 0)
    cheap_rule = Rule("cheap", lambda metrics: metrics["n_words"] < 1_000)
    assert [
        profile.rejection_rate
        for profile in profile_rules(docs, [noop_rule, costly_rule, cheap_rule], 600)
    ] == [0, 1, 0.5]
    assert Cascade.fit(docs, [noop_rule, costly_rule, cheap_rule]).rules == (
        cheap_rule,
        costly_rule,
        noop_rule,
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metrics: F.when(
            metrics["n_words"] < 20, F.raise_error("not skipped")
        ).cast("boolean"),
    )
    cascade = Cascade((RULES[0], raising_rule))
    docs = make_documents(spark, [(1, "short"), (2, make_random_text(1, 30))])
    assert_same_rows(cascade.keep(docs).select("doc_id"), [(2,)])
    assert_same_rows(
        cascade.report(docs).select("doc_id", "kept"), [(1, False), (2, True)]
    )


def test_query_skips_unreported_metrics_for_rejected_documents(
    spark, tmp_path, monkeypatch
):
    def raise_if_too_short(words):
        return F.when(F.size(words) < 20, F.raise_error("not skipped")).otherwise(0)

    monkeypatch.setattr(quality_rules, "_n_top_pair", raise_if_too_short)
    monkeypatch.setattr(Cascade, "fit", lambda docs: Cascade(RULES))
    make_documents(spark, [(1, "short"), (2, make_random_text(1, 30))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.rule_verdicts(spark, str(tmp_path)).select("doc_id", "kept"),
        [(1, False), (2, True)],
    )


def test_empty_input_preserves_rule_order(no_docs):
    cascade = Cascade.fit(no_docs)
    assert (
        cascade.rules == RULES
        and cascade.keep(no_docs).isEmpty()
        and cascade.report(no_docs).isEmpty()
    )


def test_keyword_stuffing_rule_matches_brute_force_bigram_counts(spark):
    rng = random.Random(2)
    texts = [rng.choices("aabc", k=rng.randint(0, 40)) for _ in range(1_000)]
    top_bigram_counts = [
        max(Counter(zip(words, words[1:])).values(), default=0) for words in texts
    ]
    filtered_df = Cascade(RULES[-1:]).keep(
        make_documents(
            spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
        )
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id, words in enumerate(texts)
            if 5 * top_bigram_counts[doc_id] <= len(words)
        ],
    )
