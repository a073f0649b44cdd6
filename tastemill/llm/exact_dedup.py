"""Exact deduplication by two-pass Bloom filtering.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. The first pass builds
a Bloom filter of digests that may occur more than once. The second groups only the candidate rows that match the
filter, by their full SHA-256; all other rows are unique and pass straight through. Groups are partially aggregated
before the shuffle, so a text with a billion duplicates sends its reducer only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.bloom import BloomFilter
from tastemill.llm.columns import (
    content_hash,
    lowest_id_first,
    row_key,
    collapse_whitespace,
    text_or_empty,
)
from tastemill.operators.joins import lookup
from tastemill.sources.scratch import materialize


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Exactly one row per group is marked ``kept``: the row with the lowest id, or one of them if several share that id.
    Null ids sort last, so ``keep_id`` is null only if every id in the group is null. Null text is treated as empty.
    Other columns are ignored, and empty input produces no rows.
    """
    digests = docs.select(
        "doc_id", _digest(), F.monotonically_increasing_id().alias("row_no")
    )
    candidates, unique = _split_duplicate_candidates(materialize(digests, "digests"))
    candidates = materialize(candidates, "suspects")
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min_by("row_no", lowest_id_first("row_no")).alias("keep_row_no"),
    )
    with_groups = lookup(candidates, materialize(groups, "groups"), "text_sha256")
    return with_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "row_no = keep_row_no AS kept", "text_sha256"
    ).union(unique.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with all columns unchanged.

    Ties between rows with the same id and text are broken by a hash of the full row, so results are deterministic.
    Candidates are looked up by a cheap hash of their id and raw text, so only those rows are normalized and hashed
    with SHA-256 a second time.
    """
    key_hash = F.xxhash64(row_key())
    candidate_keys, _ = _split_duplicate_candidates(
        materialize(docs.select(key_hash.alias("identity"), _digest()), "digests")
    )
    candidate_filter = BloomFilter.of_all(
        materialize(candidate_keys.select("identity"), "flagged"), F.col("identity")
    )
    candidates, unique = candidate_filter.split(docs, key_hash)
    candidate_rows = candidates.select(F.struct("*").alias("row"), "doc_id", _digest())
    with_precedence = candidate_rows.withColumn(
        "precedence", lowest_id_first(content_hash(F.col("row")))
    )
    deduplicated = with_precedence.groupBy("text_sha256").agg(
        F.min_by("row", "precedence").alias("row")
    )
    return unique.union(deduplicated.select("row.*"))


def _digest() -> Column:
    return F.sha2(collapse_whitespace(text_or_empty()), 256).alias("text_sha256")


def _split_duplicate_candidates(digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by digest into possible duplicates and rows that are guaranteed to be unique."""
    key_hash = F.xxhash64("text_sha256")
    return BloomFilter.of_repeated(digests, key_hash).split(digests, key_hash)
