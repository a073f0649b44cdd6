"""Substring deduplication: remove passages that also occur in an earlier document, using difference-cover anchors.

Every residue modulo the period is the difference of two members of a difference cover. So wherever a passage occurs
in two documents, some offset smaller than the period falls on a cover position in both. The algorithm is:

1. Hash only the short *anchors* that start at cover positions, about a fifth of all positions for 50-word windows.
2. Extend each shared anchor to the full windows around it, in every document that contains it. Grouping the windows
   by a 128-bit hash gives the extent of each match without comparing documents pairwise.
3. Remove the windows that also occur in a document with a lower id.

Both groupings pre-aggregate within each batch and shuffle a hash only for the lowest id that contains it, as one row
however often it repeats there. This limits skew: a passage in a third of the corpus sends its reducer one row per batch.
Exact duplicates are anchored once, under their lowest id. Unique texts without a shared anchor are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tastemill.llm.batches import map_rows, slices
from tastemill.llm.bloom import BloomFilter
from tastemill.llm.columns import text_or_empty, split_words
from tastemill.operators.joins import lookup
from tastemill.sources.scratch import materialize

# Perfect difference sets keyed by period. These are the smallest possible difference covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# A document's status among those in its batch that contain a hash: the only id, the lowest of several, or a higher id.
ONLY, LOWEST, LATER = 0, 1, 2

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_RESULT_SCHEMA = "text BINARY, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, stop: INT>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_OCCURRENCE_SCHEMA = "start INT, more_starts ARRAY<INT>, standing TINYINT"
_EXPLODE_STARTS_EXPR = (
    "explode(array_prepend(coalesce(more_starts, array()), start)) AS start"
)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor placement for ``window``-word windows. Anchors span at least a third of a window to limit chance matches."""

    window: int

    @property
    def period(self) -> int:
        """The period of the difference cover, in words."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(2 * self.window / 3, 1)
        )

    @property
    def anchor_words(self) -> int:
        """The longest anchor length that fits in a window when starting at any of its first ``period`` words."""
        return self.window - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        """Return the anchor start positions for a text of ``n_words`` words. Text shorter than a window has none."""
        stop = n_words - self.anchor_words + 1 if n_words >= self.window else 0
        starts = np.add.outer(
            np.arange(0, stop, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return starts[starts < stop]

    def windows_around(self, anchor_starts: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start positions of the windows that contain any of the given anchors."""
        return np.flatnonzero(
            _coverage_mask(
                anchor_starts - self.period + 1,
                self.period,
                max(n_words - self.window + 1, 0),
            )
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in the original text of a document with a lower id.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed`` word ranges
    (zero-based, ``stop`` exclusive) for each row. Words are removed with their trailing whitespace; everything else
    is unchanged. Repeats within a document or between rows with the same id are kept. Rows with a null id are excluded
    from matching. Null text becomes empty, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    anchoring = AnchorScheme(window)
    id_hash = F.xxhash64("doc_id")
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    duplicates, originals = _split_exact_duplicates(texts)
    anchors = materialize(
        _shared_anchors(originals.filter("doc_id IS NOT NULL"), anchoring), "anchors"
    )
    candidates, unmatched = BloomFilter.of_all(anchors, id_hash).split(
        originals, id_hash
    )
    # Use a text hash to distinguish rows that share an id.
    candidates = lookup(candidates, anchors, "doc_id", skewed_like=texts).withColumn(
        "variant", F.xxhash64("text")
    )
    candidates = materialize(candidates, "suspects")
    repeated_windows = materialize(
        _find_repeated_windows(
            candidates.filter("anchor_starts IS NOT NULL"), anchoring
        ),
        "cuts",
    )

    def clean_batch(batch_texts: pa.Array, start_lists: pa.Array) -> list[pa.Array]:
        starts = (row.values.to_numpy() for row in start_lists.fill_null([]))
        results = zip(
            *(
                _remove_windows(text, doc_starts, window)
                for text, doc_starts in zip(batch_texts.to_pylist(), starts)
            )
        )
        return list(
            map(pa.array, results, (pa.binary(), pa.int64(), pa.int64(), _SPANS_TYPE))
        )

    with_windows = lookup(
        candidates.drop("anchor_starts"), repeated_windows, ["doc_id", "variant"]
    )
    cleaned = map_rows(
        with_windows,
        [F.col("text"), F.col("window_starts")],
        clean_batch,
        _RESULT_SCHEMA,
        ["doc_id"],
    )
    text = F.col("text").cast("string")
    unchanged = unmatched.select(
        "doc_id", text, F.size(split_words(text)), F.lit(0), F.array()
    )
    return (
        cleaned.withColumn("text", text)
        .union(unchanged)
        .union(_remove_all_words(duplicates, window))
    )


def _split_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into exact duplicates of a lower id and the rest. The lower id supplies all of a duplicate's anchors."""
    text_hash = F.xxhash64("text")
    digest = F.sha2("text", 256).alias("digest")
    candidates, unique = BloomFilter.of_repeated(texts, text_hash).split(
        texts, text_hash
    )
    candidates = materialize(candidates.select("*", digest), "repeated_texts")
    min_ids = materialize(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("lowest_id")),
        "lowest_holders",
    )
    is_duplicate = F.expr("(doc_id > lowest_id) IS TRUE")
    joined = materialize(
        lookup(candidates, min_ids, "digest").drop("digest"), "marked_texts"
    )
    return joined.filter(is_duplicate).select(*texts.columns), unique.union(
        joined.filter(~is_duplicate).select(*texts.columns)
    )


def _remove_all_words(duplicates: DataFrame, window: int) -> DataFrame:
    """Build result rows for exact duplicates. Texts of at least ``window`` words keep only their leading whitespace."""
    text = F.col("text").cast("string")
    n_words = F.col("n_words")
    has_window = n_words >= window
    full_span = F.struct(F.lit(0).alias("start"), n_words.alias("stop"))
    return duplicates.withColumn("n_words", F.size(split_words(text))).select(
        "doc_id",
        F.when(has_window, F.regexp_extract(text, r"\A[\x20\x09-\x0D]*", 0)).otherwise(
            text
        ),
        n_words,
        F.when(has_window, n_words).otherwise(0),
        F.when(has_window, F.array(full_span)).otherwise(F.array()),
    )


def _shared_anchors(texts: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return the ``anchor_starts`` each ``doc_id`` shares with another. False positives only cost an extra extension."""

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents in _iter_distinct_documents(batches):
            starts = [anchoring.anchor_starts(words.count) for words in documents]
            yield _build_occurrences(
                batch.select(["doc_id"]),
                documents,
                starts,
                anchoring.anchor_words,
                ["hash"],
            )

    occurrences = texts.mapInArrow(
        hash_anchors, f"doc_id BIGINT, {_OCCURRENCE_SCHEMA}, hash BIGINT"
    )
    by_hash = Window.partitionBy("hash")
    is_shared = (F.col("standing") != ONLY) | (
        F.min("doc_id").over(by_hash) < F.max("doc_id").over(by_hash)
    )
    shared = (
        occurrences.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .selectExpr("doc_id", _EXPLODE_STARTS_EXPR)
    )
    return shared.groupBy("doc_id").agg(F.collect_set("start").alias("anchor_starts"))


def _find_repeated_windows(candidates: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Find ``window_starts`` around shared anchors that also occur under a lower id, per ``doc_id`` and ``variant``."""

    def extend_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents in _iter_distinct_documents(batches):
            anchors = (row.values.to_numpy() for row in batch["anchor_starts"])
            starts = [
                anchoring.windows_around(doc_anchors, words.count)
                for doc_anchors, words in zip(anchors, documents)
            ]
            yield _build_occurrences(
                batch.select(["doc_id", "variant"]),
                documents,
                starts,
                anchoring.window,
                ["high", "low"],
            )

    schema = (
        f"doc_id BIGINT, variant BIGINT, {_OCCURRENCE_SCHEMA}, high BIGINT, low BIGINT"
    )
    occurrences = candidates.select(
        "text", "doc_id", "variant", "anchor_starts"
    ).mapInArrow(extend_anchors, schema)
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    is_repeat = (F.col("standing") == LATER) | (F.col("doc_id") > min_doc_id)
    repeats = (
        occurrences.withColumn("is_repeat", is_repeat)
        .filter("is_repeat")
        .selectExpr("doc_id", "variant", _EXPLODE_STARTS_EXPR)
    )
    return repeats.groupBy("doc_id", "variant").agg(
        F.collect_set("start").alias("window_starts")
    )


class _HashableWords:
    """Whitespace-normalized text with word offsets, for hashing arbitrary word n-grams."""

    def __init__(self, text: bytes):
        self._joined = b" ".join([b"", *text.split(), b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))
        self.count = len(self._spaces) - 1

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return 128-bit hashes of the ``length``-word n-grams at ``starts``, as two 64-bit columns."""
        bounds = zip(
            self._spaces[starts].tolist(), self._spaces[starts + length].tolist()
        )
        digests = b"".join(
            [xxh3_128_digest(self._joined[begin:end]) for begin, end in bounds]
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _iter_distinct_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[_HashableWords]]]:
    """Yield each batch slice, deduplicated on ``doc_id`` and ``text``, along with the words of each text."""
    for batch in slices(batches):
        row_indices = {
            key: index
            for index, key in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            )
        }
        yield batch.take(list(row_indices.values())), [
            _HashableWords(text) for _, text in row_indices
        ]


def _build_occurrences(
    owners: pa.RecordBatch,
    documents: list[_HashableWords],
    starts: list[np.ndarray],
    length: int,
    hash_columns: list[str],
) -> pa.RecordBatch:
    """Build one row per document and distinct n-gram: the ``owners`` columns, start positions, ``standing`` and hash.

    ``LATER`` occurrences are known duplicates before the shuffle, so they are collapsed into one row per document,
    with the document id as a placeholder hash.
    """
    doc_indices = np.repeat(
        np.arange(len(owners)), [len(doc_starts) for doc_starts in starts]
    )
    hashes = np.concatenate(
        [
            words.hashes(doc_starts, length)
            for words, doc_starts in zip(documents, starts)
        ]
    )
    hashes = hashes[:, : len(hash_columns)]
    ids = owners["doc_id"].to_numpy()[doc_indices]
    status, ngram_ids = _classify_occurrences(hashes, ids)
    hashes = np.where((status == LATER)[:, None], ids[:, None], hashes)

    group_keys = doc_indices * (len(doc_indices) + 1) + np.where(
        status == LATER, len(doc_indices), ngram_ids
    )
    order = np.argsort(group_keys, kind="stable")
    is_first = np.diff(group_keys[order], prepend=-1) > 0
    sorted_starts = np.concatenate(starts).astype(np.int32)[order]
    first_indices = order[is_first]
    offsets = np.append(np.cumsum(~is_first)[is_first], np.sum(~is_first)).astype(
        np.int32
    )
    more_starts = pa.ListArray.from_arrays(
        offsets, sorted_starts[~is_first], mask=pa.array(np.diff(offsets) == 0)
    )
    doc_keys = owners.take(doc_indices[first_indices])
    new_columns = {
        "start": sorted_starts[is_first],
        "more_starts": more_starts,
        "standing": status[first_indices],
    }
    new_columns |= dict(zip(hash_columns, hashes[first_indices].T))
    return pa.record_batch(
        dict(zip(doc_keys.column_names, doc_keys.columns)) | new_columns
    )


def _classify_occurrences(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's status in the batch and the index of the first occurrence with the same hash."""
    status = np.full(len(ids), ONLY, np.int8)
    first_indices = np.zeros(len(ids), np.int64)
    if len(ids):
        order = np.argsort(hashes[:, 0])
        is_new_hash = np.append(True, np.diff(hashes[order], axis=0).any(axis=1))
        group_starts = np.flatnonzero(is_new_hash)
        group_ids = np.cumsum(is_new_hash) - 1
        ids = ids[order]
        status[order[ids < np.maximum.reduceat(ids, group_starts)[group_ids]]] = LOWEST
        status[order[ids > np.minimum.reduceat(ids, group_starts)[group_ids]]] = LATER
        first_indices[order] = np.minimum.reduceat(order, group_starts)[group_ids]
    return status, first_indices


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask of ``size`` positions, true inside any interval ``[start, start + length)``."""
    start_counts, end_counts = (
        np.bincount(np.clip(bounds, 0, size), minlength=size + 1)
        for bounds in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive stop index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_windows(
    text: bytes, window_starts: np.ndarray, window: int
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    if not len(window_starts):
        return text, len(text.split()), 0, []
    word_offsets = _runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])[:, 0]
    is_removed = _coverage_mask(window_starts, window, len(word_offsets))
    removed_spans = _runs(is_removed)
    byte_bounds = [
        0,
        *np.append(word_offsets, len(text))[removed_spans.ravel()].tolist(),
        len(text),
    ]
    cleaned_text = b"".join(
        text[begin:end] for begin, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        cleaned_text,
        len(word_offsets),
        int(is_removed.sum()),
        list(map(tuple, removed_spans.tolist())),
    )
