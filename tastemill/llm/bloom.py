"""Bloom filters that let most rows of a table skip a shuffle.

Each key sets a few bits in one 64-bit word. For every million rows, a task builds a pair of sparse filters (bits *seen*
and bits seen *twice*) and emits only the words it updated. The pairs are merged per slice on the executors.

A filter is sized by its key count, so its false positive rate is constant. Filters up to ``spark.tastemill.bloomBytes``
are broadcast. Larger ones stay on the executors: each block of rows looks up its hashes in the slices, and the matches
form a small per-block filter. In both cases, the rows themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.session import Setting
from tastemill.sources.scratch import materialize, materialize_bucketed

BLOOM_BYTES = Setting("spark.tastemill.bloomBytes", 128 * 2**20)
# These values give a false positive rate of 1 in 200.
BITS_PER_KEY = 16
PROBES = 4
MIN_SLICES = 64
MAX_SLICE_WORDS = 2**20
# Consecutive rows of a task that share a block filter, and that filter's size. It adds 1 false positive in 1,000.
BLOCK_ROWS = 2**20
BLOCK_BITS_PER_KEY = 32

_WORD_UPDATE_DTYPE = np.dtype([("offset", "<u4"), ("seen", "<u8"), ("twice", "<u8")])


@dataclass(frozen=True)
class FilterShape:
    """The size of a filter: ``n_slices`` slices of ``slice_words`` words each."""

    n_slices: int
    slice_words: int

    @classmethod
    def for_keys(cls, n_keys: int) -> FilterShape:
        """Size a filter for ``n_keys`` keys, with each slice small enough to fit in a task's memory."""
        n_words = max(ceil(n_keys * BITS_PER_KEY / 64), 1)
        n_slices = max(ceil(n_words / MAX_SLICE_WORDS), MIN_SLICES)
        return cls(n_slices, ceil(n_words / n_slices))

    @property
    def n_words(self) -> int:
        """The total number of words across all slices."""
        return self.n_slices * self.slice_words


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with possible false positives but no false negatives.

    ``slices`` holds the ``words`` of every ``slice`` that a key maps to. They are also broadcast if small enough.
    """

    shape: FilterShape
    slices: DataFrame
    words: Broadcast | None

    @classmethod
    def of_all(cls, df: DataFrame, key_hash: Column) -> BloomFilter:
        """Build a filter of all hashes in ``df``."""
        return cls._of(df.select(key_hash.alias("key_hash")), "seen")

    @classmethod
    def of_repeated(cls, df: DataFrame, key_hash: Column) -> BloomFilter:
        """Build a filter of the hashes that occur in two or more rows of ``df``."""
        return cls._of(df.select(key_hash.alias("key_hash")), "twice")

    @classmethod
    def _of(cls, hashes: DataFrame, bitset_name: str) -> BloomFilter:
        shape = FilterShape.for_keys(hashes.count())
        slices = _build_slices(hashes, shape, bitset_name)
        can_broadcast = 8 * shape.n_words <= BLOOM_BYTES.of(hashes.sparkSession)
        return cls(
            shape, slices, _broadcast_filter(slices, shape) if can_broadcast else None
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose hash might be in the filter and all other rows, without shuffling either."""
        if (words := self.words) is None:
            return self._split_by_block(df, key_hash)

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            index, masks = _word_indexes_and_masks(hashes, len(words.value))
            return pa.array((words.value[index] & masks) == masks)

        return df.filter(probe(key_hash)), df.filter(~probe(key_hash))

    def _split_by_block(
        self, df: DataFrame, key_hash: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by joining it to per-block filters. Tasks write their rows as buckets to avoid shuffling them.

        Hashes are deduplicated within a block, so a hot key with a billion rows costs its slice one lookup per block.
        """
        block = F.expr(f"monotonically_increasing_id() div {BLOCK_ROWS} AS block")
        rows = df.select(F.struct("*").alias("row"), key_hash.alias("key_hash"), block)
        rows = materialize_bucketed(rows, "block", "blocks")

        index = _word_index(F.lit(self.shape.n_words))
        slice_words = F.lit(self.shape.slice_words)
        in_filter = (
            F.col("slice") == F.call_function("div", index, slice_words)
        ) & _has_bits(index % slice_words)
        matches = (
            rows.select("block", "key_hash")
            .distinct()
            .join(self.slices.hint("merge"), in_filter, "semi")
        )
        block_filters = matches.groupBy("block").applyInArrow(
            _build_block_filter, "owner BIGINT, words ARRAY<BIGINT>"
        )
        block_filters = materialize(block_filters, "block_filters").hint("shuffle_hash")

        join_cond = (F.col("block") == F.col("owner")) & _has_bits(
            _word_index(F.size("words"))
        )
        candidates, unmatched = (
            rows.join(block_filters, join_cond, how).select("row.*")
            for how in ("semi", "anti")
        )
        return candidates, unmatched


def _word_indexes_and_masks(
    hashes: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in a filter of ``n_words`` words, and its bit mask within that word."""
    keys = hashes.to_numpy().view(np.uint64)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (keys >> 6 * probe & 63) for probe in range(PROBES)]
    )
    return (keys >> 6 * PROBES) % n_words, masks


def _word_index(n_words: Column) -> Column:
    """Return the word index for the ``key_hash`` column, matching :func:`_word_indexes_and_masks`."""
    return F.shiftrightunsigned("key_hash", 6 * PROBES) % n_words


def _has_bits(index: Column) -> Column:
    """Check whether ``words[index]`` has every bit that :func:`_word_indexes_and_masks` sets for ``key_hash``."""
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((key_hash >>> {6 * probe}) & 63))"
            for probe in range(PROBES)
        )
    )
    return F.col("words")[index.cast("int")].bitwiseAND(mask) == mask


def _compute_word_updates(
    hashes: pa.Array, shape: FilterShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted slice ids and word updates for the filter pair. A doubling prefix scan merges keys in one word."""
    index, seen = _word_indexes_and_masks(hashes, shape.n_words)
    order = np.argsort(index)
    index, seen, twice = index[order], seen[order], np.zeros_like(seen)
    step = 1
    while (same_word := index[step:] == index[:-step]).any():
        seen_before = seen[:-step] * same_word
        twice[step:] |= twice[:-step] * same_word | seen_before & seen[step:]
        seen[step:] |= seen_before
        step *= 2
    is_last = np.append(index[1:] != index[:-1], True)
    slice_ids, offset = np.divmod(index[is_last].astype(np.int64), shape.slice_words)
    return slice_ids, np.rec.fromarrays(
        [offset, seen[is_last], twice[is_last]], dtype=_WORD_UPDATE_DTYPE
    )


def _iter_hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield a task's hashes in blocks of about ``BLOCK_ROWS``, however small the input batches are."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch.column(0))
        if (n_rows := n_rows + len(batch)) >= BLOCK_ROWS:
            yield pa.concat_arrays(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_arrays(buffer)


def _build_slices(hashes: DataFrame, shape: FilterShape, bitset_name: str) -> DataFrame:
    """Build the filter's ``slice, words`` rows from either the ``"seen"`` or the ``"twice"`` bitset."""

    def emit_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_hash_blocks(batches):
            slice_ids, updates = _compute_word_updates(block, shape)
            slices, starts = np.unique(slice_ids, return_index=True)
            payloads = [chunk.tobytes() for chunk in np.split(updates, starts[1:])]
            yield pa.record_batch({"slice": slices, "touched": payloads})

    def merge_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bitsets = np.zeros(shape.slice_words, _WORD_UPDATE_DTYPE)
        for batch in batches:
            for payload in batch["touched"].to_pylist():
                updates = np.frombuffer(payload, _WORD_UPDATE_DTYPE)
                offset = updates["offset"]
                bitsets["twice"][offset] |= (
                    updates["twice"] | updates["seen"] & bitsets["seen"][offset]
                )
                bitsets["seen"][offset] |= updates["seen"]
        yield pa.record_batch(
            {
                "slice": [key[0].as_py()],
                "words": [bitsets[bitset_name].astype(np.int64)],
            }
        )

    updates_df = hashes.mapInArrow(emit_updates, "slice BIGINT, touched BINARY")
    return updates_df.groupBy("slice").applyInArrow(
        merge_updates, "slice BIGINT, words ARRAY<BIGINT>"
    )


def _broadcast_filter(slices: DataFrame, shape: FilterShape) -> Broadcast:
    words = np.zeros((shape.n_slices, shape.slice_words), np.int64)
    collected = slices.toArrow()
    for slice_id, word_list in zip(collected["slice"].to_pylist(), collected["words"]):
        words[slice_id] = word_list.values.to_numpy()
    return slices.sparkSession.sparkContext.broadcast(words.ravel().view(np.uint64))


def _build_block_filter(flagged: pa.Table) -> pa.Table:
    """Build a Bloom filter of the hashes in one block that matched the main filter."""
    words = np.zeros(ceil(len(flagged) * BLOCK_BITS_PER_KEY / 64), np.uint64)
    np.bitwise_or.at(
        words,
        *_word_indexes_and_masks(flagged["key_hash"].combine_chunks(), len(words)),
    )
    return pa.table({"owner": flagged["block"][:1], "words": [words.view(np.int64)]})
