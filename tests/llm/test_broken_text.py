"""Test that the operators tolerate invalid UTF-8, as found in web crawls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastemill.llm import bpe, queries
from tastemill.llm.language import LanguageProfiles
from tastemill.llm.substring_dedup import remove_repeated_passages
from tastemill.llm.token_counts import count_tokens
from tastemill.llm.vocabulary import Vocabulary
from tests.comparing import assert_same_rows

# Synthetic encoding errors: Latin-1, a truncated multibyte character and stray bytes.
TEXTS = [b"caf\xe9 au lait", b"\xff price \xe2\x82 caf\xe9 au lait", b"plain \x80\x80"]

CHARACTER_LEVEL_OPERATIONS = {
    "language": lambda docs: LanguageProfiles.fit(docs).predict(docs),
    "token_counts": lambda docs: count_tokens(
        docs, Vocabulary.load(queries.TOKENIZER_FILE)
    ),
    "bpe": lambda docs: bpe.encode(
        docs, Vocabulary.load(queries.TOKENIZER_FILE), leaf_bytes=20
    ),
}


@pytest.fixture(scope="module")
def broken_docs(spark):
    rows = ", ".join(
        f"({doc_id}L, string(X'{text.hex()}'), 'xx')"
        for doc_id, text in enumerate(TEXTS)
    )
    return spark.sql(f"VALUES {rows} AS docs(doc_id, text, lang)")


@pytest.mark.parametrize("name", CHARACTER_LEVEL_OPERATIONS)
def test_invalid_bytes_decode_as_replacement_characters(broken_docs, name):
    repaired = F.lit([text.decode(errors="replace") for text in TEXTS])[F.col("doc_id")]
    results = CHARACTER_LEVEL_OPERATIONS[name](
        broken_docs.union(broken_docs.withColumn("text", repaired))
    )
    assert_same_rows(results.distinct().select("doc_id"), zip(range(len(TEXTS))))


def test_passage_removal_preserves_other_bytes(broken_docs):
    cleaned = remove_repeated_passages(broken_docs, window=3).selectExpr(
        "doc_id", "binary(text)"
    )
    assert dict(cleaned.collect()) == {
        0: TEXTS[0],
        1: b"\xff price \xe2\x82 ",
        2: TEXTS[2],
    }
