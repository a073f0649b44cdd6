"""Vectorised word tokenization: encodes a batch of texts as integer arrays to avoid per-word Python overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tastemill.kernels.product import ranges

WHITE_SPACE = b" \t\n\v\f\r"


class TokenizedTexts:
    """The dictionary-encoded words of a batch of non-null texts, indexed from 0 across the batch.

    ``codes`` holds each word's index in ``vocabulary``. Text ``t`` spans the words from ``firsts[t]`` to
    ``firsts[t + 1]`` (exclusive). ``content`` concatenates all texts, each preceded by a line feed; ``offsets`` and
    ``text_offsets`` are the byte offsets at which words and texts start in it. ``fold_case`` lower-cases ASCII only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        contents = texts.cast(pa.large_binary()).to_pylist()
        self.content = b"\n".join([b"", *contents, b""])
        if fold_case:
            self.content = self.content.lower()
        self.text_offsets = np.cumsum([1, *(len(content) + 1 for content in contents)])

        is_separator = self.marks(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.offsets = boundaries[::2]
        self.firsts = np.searchsorted(self.offsets, self.text_offsets)

        value_offsets = np.concatenate(
            ([0], np.cumsum(boundaries[1::2] - self.offsets))
        )
        buffers = [
            None,
            pa.py_buffer(value_offsets),
            pa.py_buffer(self.content.translate(None, separators)),
        ]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(self.offsets), buffers)
        )
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes of ``content`` that are in ``byte_values``."""
        return np.frombuffer(
            self.content.translate(bytes(value in byte_values for value in range(256))),
            bool,
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash per vocabulary entry. Unlike codes, hashes are stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_pylist()),
            np.uint64,
            len(self.vocabulary),
        )

    def columns(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield one array for each of the first ``width`` positions of the word spans: code + 1, or 0 as padding."""
        return (
            (self.codes.take(starts + offset, mode="clip") + 1) * (lengths > offset)
            for offset in range(width)
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the words of each given span, joined by single spaces."""
        words = self.vocabulary.take(self.codes[ranges(starts, lengths)])
        word_lists = pa.LargeListArray.from_arrays(
            np.concatenate(([0], np.cumsum(lengths))), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def encode_sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative integer columns as one integer per row, preserving equality and lexicographic order."""
    codes, n_codes = np.int64(0), 1
    for column in columns:
        n_values = int(column.max(initial=0)) + 1
        if n_codes * n_values >= 2**63:
            codes, n_codes = np.unique(codes, return_inverse=True)[1], len(codes)
        codes = codes * n_values + column
        n_codes = n_codes * n_values
    return codes


def factorize_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct code, in ascending code order, and each code's group id."""
    unique_codes, group_ids = np.unique(codes, return_inverse=True)
    representative_indices = np.empty(len(unique_codes), np.int64)
    representative_indices[group_ids] = np.arange(len(codes))
    return representative_indices, group_ids


def mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with a multiply-xorshift step. The mapping is bijective, so it adds no collisions."""
    hashes = hashes * np.uint64(0x9E37_79B9_7F4A_7C15)
    return hashes ^ hashes >> np.uint64(32)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the given ranges."""
    start_counts, stop_counts = (
        np.bincount(boundaries, minlength=size + 1) for boundaries in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, stop)`` row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
