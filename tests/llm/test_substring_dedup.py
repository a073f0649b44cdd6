"""Tests that anchor-based substring deduplication finds the same passages as comparing all sliding windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import substring_dedup
from tastemill.llm.bloom import BLOOM_BYTES
from tastemill.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    split_words,
)
from tests.settings import LARGE_SCALE_CONF, configured

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    tokenized_rows, min_id_by_window, results = (
        [(doc_id, split_words(text)) for doc_id, text, *_ in rows],
        {},
        [],
    )
    for doc_id, words in sorted(
        (row for row in tokenized_rows if row[0] is not None), reverse=True
    ):
        min_id_by_window |= dict.fromkeys(sliding_windows(words), doc_id)
    for doc_id, words in tokenized_rows:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return results


def run_substring_dedup(docs, length: int = 50) -> list[tuple]:
    return [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [position for span in spans for position in range(*span.values())],
        )
        for doc_id, text, n_words, n_removed, spans in collect_rows(
            remove_repeated_passages(docs, length)
        )
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_hashes_less_than_a_fifth_of_positions():
    assert len(AnchorScheme(50).anchor_starts(10_000)) < 2_000


def test_detects_min_length_passage_at_every_offset_pair(spark):
    rows = []
    for case in range(31 * 31):
        for doc_id, offset in enumerate(divmod(case, 31), 2 * case):
            rows.append(
                (
                    doc_id,
                    f"{make_random_text(doc_id, offset)} {make_random_text(f'case {case}', 50)} {make_random_text(-doc_id, case % 3)}",
                )
            )
    deduped_df = remove_repeated_passages(make_documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "n_removed"),
        [(doc_id, 50 * (doc_id % 2)) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    ("length", "settings"),
    [
        (50, {}),
        (50, {**LARGE_SCALE_CONF, **SMALL_BATCH_CONF, BLOOM_BYTES.key: 0}),
        (12, SMALL_BATCH_CONF),
        (1, {}),
    ],
)
def test_dedup_matches_brute_force_on_overlapping_excerpts(spark, length, settings):
    rng = random.Random(length)
    source_words = make_random_text("book", 900).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.choice([20, 49, 50, 51, 90])])

    footer = make_random_text("a third of all documents have this", 60)
    rows = [
        (
            rng.randrange(200),
            f"{sample_excerpt()} {make_random_text(i, i % 5)}\n{sample_excerpt()} {footer * (i % 3 == 0)}",
        )
        for i in range(150)
    ]
    with configured(spark, settings):
        assert_same_rows(
            run_substring_dedup(make_documents(spark, rows), length),
            brute_force_substring_dedup(rows, length),
        )


def test_dedup_matches_brute_force_on_edge_cases(odd_docs):
    assert_same_rows(
        run_substring_dedup(odd_docs), brute_force_substring_dedup(EDGE_CASE_ROWS, 50)
    )


def test_preserves_whitespace_outside_removed_passages(spark):
    original_text = f" {make_random_text(1, 50)}\n\n"
    deduped_df = remove_repeated_passages(
        make_documents(
            spark, [(1, original_text), (2, f"é\t\tb\n{make_random_text(1, 50)}  c \n")]
        )
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, original_text), (2, "é\t\tb\nc \n")]
    )


def test_empty_input_returns_empty_output(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()


def test_single_repeated_word_emits_one_occurrence_row_per_document():
    words = substring_dedup._HashableWords(b"la " * 20_000)
    starts = np.arange(19_951)
    occurrences = substring_dedup._build_occurrences(
        pa.record_batch({"doc_id": [2, 1]}), [words] * 2, [starts] * 2, 50, ["hash"]
    )
    assert [(row["doc_id"], row["standing"]) for row in occurrences.to_pylist()] == [
        (2, 2),
        (1, 1),
    ]
    assert all(
        [row["start"], *row["more_starts"]] == starts.tolist()
        for row in occurrences.to_pylist()
    )


def test_exact_duplicates_are_anchored_once_and_still_deduplicated(spark, monkeypatch):
    anchor_inputs = []
    original_shared_anchors = substring_dedup._shared_anchors
    monkeypatch.setattr(
        substring_dedup,
        "_shared_anchors",
        lambda *args: anchor_inputs.append(args[0]) or original_shared_anchors(*args),
    )
    long_text = f"\n {make_random_text(1, 50)} "
    short_text = make_random_text(2, 49)
    rows = [
        *((doc_id, long_text) for doc_id in (None, 5, *range(5, 40))),
        *((doc_id, short_text) for doc_id in range(40, 50)),
        (50, f"first{long_text}last"),
    ]
    deduped_rows = collect_rows(remove_repeated_passages(make_documents(spark, rows)))
    assert_same_rows(anchor_inputs[0].select("doc_id"), [(5,), (5,), (40,), (50,)])
    assert (6, "\n ", 50, 50, [{"start": 0, "stop": 50}]) in deduped_rows and (
        41,
        short_text,
        49,
        0,
        [],
    ) in deduped_rows
    assert_same_rows(
        run_substring_dedup(make_documents(spark, rows)),
        brute_force_substring_dedup(rows, 50),
    )
