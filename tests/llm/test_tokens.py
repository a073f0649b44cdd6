"""Tests that token counts, token IDs and decoded text match the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import random
import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastemill.llm import bpe
from tastemill.llm.token_counts import count_tokens, whole_tokens
from tastemill.llm.vocabulary import PLAIN_CHARACTERS, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text

# Synthetic fragments that exercise every normaliser and pre-tokenizer rule.
TEXT_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |> </w> the The ing 's 'LL ' ! !? 7 42".split(),
    *"½éeΣİß語한\u0301 \t\n\x0b\x1c\x00\x85\xa0\u2003\u200b\U0001f600\U000f0000",
    "  ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file_name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def vocabulary(file_name) -> Vocabulary:
    return Vocabulary.load(file_name)


@pytest.fixture(scope="module")
def library(file_name) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file_name}")


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_fragment_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(n)
    ]


def pre_tokenize(vocabulary: Vocabulary, texts: list[str]) -> list[str]:
    pre_tokens, index_lists = vocabulary.pre_tokenize(pa.array(texts, pa.string()))
    return [
        "".join(pre_tokens.take(indexes.values).to_pylist()) for indexes in index_lists
    ]


def encode_as_tree(
    pre_tokenized: str, height: int, vocabulary: Vocabulary
) -> list[int]:
    nodes = [
        bpe.encode_leaf(leaf, vocabulary) for leaf in bpe.halve(pre_tokenized, height)
    ]
    while len(nodes) > 1:
        nodes = [
            bpe.merge_encodings(left, right, vocabulary)
            for left, right in zip(nodes[::2], nodes[1::2])
        ]
    return (nodes[0] // 2).tolist()


def test_token_counts_match_library_on_edge_cases(odd_docs, vocabulary, library):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_with_library(library, text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(count_tokens(odd_docs, vocabulary), expected)


def test_token_counts_match_library_on_random_fragments(spark, vocabulary, library):
    rows = list(enumerate(make_fragment_texts(1_000)))
    counts_df = count_tokens(make_documents(spark, rows), vocabulary).drop("n_bytes")
    assert_same_rows(
        counts_df,
        [(doc_id, len(encode_with_library(library, text))) for doc_id, text in rows],
    )


def test_whole_tokens_excludes_entries_unreachable_by_merge_order(spark):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    tokens = ["a", "b", "c", "bc", "ab", "abc"]
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    vocabulary = Vocabulary(json.dumps(config | {"added_tokens": []}))
    assert whole_tokens(vocabulary).to_pylist() == ["a ", "b ", "c ", "bc ", "ab "]
    assert_same_rows(
        count_tokens(make_documents(spark, [(1, "abc"), (2, "ab")]), vocabulary),
        [(1, 3, 2), (2, 2, 1)],
    )


def test_pre_tokenization_matches_library_on_all_plain_characters(vocabulary, library):
    plain_chars = re.findall(
        f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = " ".join(f"a{char}{char}!" for char in plain_chars)
    assert encode_as_tree(
        pre_tokenize(vocabulary, [text])[0], 0, vocabulary
    ) == encode_with_library(library, text)


@pytest.mark.parametrize("height", [0, 1, 3, 6])
def test_token_ids_are_independent_of_tree_height(vocabulary, library, height):
    unsegmented_texts = [
        "a" * 1_001,
        "ab" * 333,
        "!" * 777,
        "語" * 100,
        make_random_text(1, 300).replace(" ", ""),
        "",
        " ",
    ]
    texts = make_fragment_texts(150) + unsegmented_texts
    for text, pre_tokenized in zip(texts, pre_tokenize(vocabulary, texts)):
        assert encode_as_tree(pre_tokenized, height, vocabulary) == encode_with_library(
            library, text
        ), text


def test_encode_and_decode_match_library_on_edge_cases(odd_docs, vocabulary, library):
    encoded_rows = [
        (doc_id, encode_with_library(library, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded_rows
    ]
    assert_same_rows(bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary), expected)


def test_rows_with_duplicate_or_null_doc_ids_are_encoded_separately(
    spark, vocabulary, library
):
    rows = [
        ([None, 1][i % 2], text)
        for i, text in enumerate([*make_fragment_texts(60), " " * 99] * 2)
    ]
    encoded_df = bpe.encode(make_documents(spark, rows), vocabulary, leaf_bytes=16)
    assert_same_rows(
        encoded_df,
        [(doc_id, encode_with_library(library, text)) for doc_id, text in rows],
    )


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    rows = list(enumerate(make_fragment_texts(200)))
    assert_same_rows(
        bpe.decode(
            bpe.encode(make_documents(spark, rows), vocabulary), vocabulary
        ).drop("token_ids"),
        rows,
    )


def test_decode_matches_library_on_random_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    rows = [
        (rng.choices(range(limit), k=12),)
        for limit in (256, library.get_vocab_size())
        for _ in range(300)
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids ARRAY<INT>"), vocabulary
    ).select("decoded")
    assert_same_rows(
        decoded_df,
        [(library.decode(ids, skip_special_tokens=False),) for [ids] in rows],
    )


def test_decode_returns_empty_string_for_null_ids_and_preserves_other_columns(
    spark, vocabulary
):
    encoded_df = spark.sql(
        "SELECT 'old' AS decoded, 5 AS `a.b`, CAST(NULL AS ARRAY<BIGINT>) AS token_ids"
    )
    assert_same_rows(bpe.decode(encoded_df, vocabulary), [(5, None, "")])


def test_empty_input_returns_empty_output(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).isEmpty()
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).isEmpty()
