"""Shared table fixtures for the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    docs = make_documents(spark, EDGE_CASE_ROWS)
    with_clashing_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(n_chars > 2) AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus_dir) -> DataFrame:
    return spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])
