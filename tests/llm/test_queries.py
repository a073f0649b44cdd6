"""Tests that corpus queries match their SQL or Python references, and that Spark-native ones use no Python workers."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tastemill.llm import queries, queries_sql
from tastemill.llm.mixing import sample_mix
from tastemill.llm.quality_rules import RULES, Cascade
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    sha256,
    split_words,
)
from tests.llm.test_mixing import assert_valid_plan
from tests.llm.test_quality_rules import brute_force_quality_metrics as plain_measures
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    components,
    brute_force_fingerprint,
)
from tests.llm.test_substring_dedup import brute_force_substring_dedup as plain_cuts

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DEDUP_SQL,
    queries.rule_verdicts: queries_sql.QUALITY_RULES_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, data_dir).toArrow()
    assert (
        actual.column_names == expected.column_names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(actual, expected)


def test_formatting_rules_and_mixing_use_only_native_spark_expressions(
    spark, small_dir, capsys
):
    docs = queries.read_documents(spark, small_dir)
    for df in (
        queries.transcript_digests(
            spark.read.parquet(f"{small_dir}/conversations.parquet")
        ),
        queries.rule_verdicts(spark, small_dir),
        queries.source_mix(spark, small_dir),
        sample_mix(Cascade(RULES).keep(docs), queries.MIX_CONFIG),
    ):
        df.explain()
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian")
    )


@pytest.fixture(params=["medium_dir", "odd_corpus_dir"])
def corpus(request) -> tuple[str, list[tuple]]:
    """Return a data directory and the rows of its documents table."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, collect_rows(pq.read_table(f"{data_dir}/documents.parquet"))


def test_quality_metrics_and_filter_flags_match_python_reference(spark, corpus):
    (data_dir, rows), expected = corpus, []
    for doc_id, text, *_ in rows:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines = (
            metrics
        ) = plain_measures(text)
        top_bigram_count = max(Counter(pairwise(split_words(text))).values(), default=0)
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        is_low_quality = (
            max(4 * n_symbols, word_chars / 25, 5 * top_bigram_count) > n_words
            or 2 * n_dup_lines > n_lines
        )
        expected.append(
            (
                doc_id,
                *metrics[:-1],
                base_failed,
                not (base_failed or is_low_quality),
                n_lines,
            )
        )
    assert_same_rows(queries.rule_verdicts(spark, data_dir), expected)


def test_mix_targets_match_python_reference(spark, corpus):
    data_dir, rows = corpus
    assert_valid_plan(queries.source_mix(spark, data_dir), rows)


def test_substring_dedup_digests_match_python_reference(spark, corpus):
    data_dir, rows = corpus
    expected = [
        (doc_id, *counts, sha256(" ".join(remaining_words)))
        for doc_id, remaining_words, *counts, _ in plain_cuts(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_token_counts_and_digests_match_tokenizers_library(spark, odd_corpus_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    counts = []
    digests = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 2_048))
        digests.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(queries.document_token_counts(spark, odd_corpus_dir), counts)
    assert_same_rows(queries.token_round_trip(spark, odd_corpus_dir), digests)


def test_hex_fingerprints_and_components_match_python_reference(spark, odd_corpus_dir):
    rows = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    fingerprints = sorted({fingerprint for _, fingerprint in rows})
    expected = []
    component_by_fingerprint = components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in component_by_fingerprint[fingerprint]
            and other_id is not None
        ]
        expected.append(
            (doc_id, f"{fingerprint % 2**64:016x}", min(member_ids, default=None))
        )
    assert_same_rows(
        queries.near_copies(spark, odd_corpus_dir).drop("component_size"), expected
    )


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.document_languages, 4, 2), (queries.quality_scores, 5, 0)],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, query, n_folds, fold
):
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in range(60)
    ]
    results = []
    for flip in (False, True):
        labels = [
            doc_id % 2 ^ (flip and held_out)
            for doc_id, held_out in enumerate(is_held_out)
        ]
        texts = [
            make_random_text(doc_id, 20, ("abcdef", "uvwxyz")[doc_id % 2])
            for doc_id in range(60)
        ]
        docs = make_documents(
            spark,
            [
                (doc_id, texts[doc_id], str(label))
                for doc_id, label in enumerate(labels)
            ],
        )
        docs.write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        docs.selectExpr("doc_id", "int(lang) AS quality").write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        results.append(collect_rows(query(spark, f"{tmp_path}/{flip}")))
    assert_same_rows(*results)
    assert_same_rows([row[:2] for row in results[0]], enumerate(is_held_out))
