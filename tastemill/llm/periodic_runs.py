"""Detect and collapse consecutive repetitions in a text, such as those left by a looping generator or crawler.

A *run* is a maximal periodic span of words, taken with its smallest period. Under one of two opposite word orderings,
the minimal rotation of its period is the longest Lyndon word wherever it starts in the run (Bannai et al., "The runs
theorem"). The Lyndon arrays for both orderings therefore identify a *root* of every run, regardless of its period:

1. The first phase of Baier's suffix sorting algorithm computes a Lyndon array directly, without sorting the suffixes.
2. Each root that is immediately repeated is expanded into its run by longest common extensions in both directions.

Every word of a run is covered by an n-gram that occurs several times in its text, so spans without such an n-gram
are skipped without missing any runs. Each text is processed independently, so there is no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import map_rows
from tastemill.llm.columns import text_or_empty
from tastemill.llm.words import TokenizedTexts, coverage_mask, mix_bits, find_true_runs

_RESULT_SCHEMA = "text BINARY, n_words BIGINT, n_dropped BIGINT, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>"
_RUNS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
)

# A run's (start index, length, period), measured in words.
Run = tuple[int, int, int]


def collapse_runs(
    docs: DataFrame,
    min_length: int = 24,
    min_repeats: int = 3,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Collapse every run of at least ``min_length`` words and ``min_repeats`` periods to its first period.

    Each output row has the ``carry`` columns, the collapsed ``text``, the original ``n_words``, ``n_dropped``, and the
    ``runs`` (zero-based ``start``, ``length``, ``period``) sorted by start and period. A word and its trailing
    whitespace are removed if any run covers it past that run's first period; everything else is unchanged. Words are
    compared bytewise. A null text becomes empty, ids may be null or duplicated, identical texts get identical results,
    and empty input returns no rows. A task needs memory for about 20 times a text's size, or 100 times where it repeats.
    """
    if min_length < 1 or min_repeats < 3:
        raise ValueError("a run needs at least one word and three periods")

    def collapse_batch(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        contents = texts.to_pylist()
        runs = [[] for _ in contents]
        n_dropped = np.zeros(len(contents), np.int64)
        is_candidate = _in_recurring_window(
            words, ceil(min_length / min_repeats), min_repeats
        )
        for row in np.unique(words.text_of[is_candidate]).tolist():
            word_slice = slice(words.firsts[row], words.firsts[row + 1])
            for span_start, span_end in find_true_runs(
                is_candidate[word_slice]
            ).tolist():
                span_runs = find_runs(
                    words.codes[word_slice][span_start:span_end],
                    min_length,
                    min_repeats,
                )
                runs[row] += [
                    (span_start + start, length, period)
                    for start, length, period in span_runs
                ]
            if runs[row]:
                offsets = words.offsets[word_slice] - words.text_offsets[row]
                contents[row], n_dropped[row] = _collapse(
                    contents[row], offsets, runs[row]
                )
        counts = map(pa.array, (np.diff(words.firsts), n_dropped))
        return [pa.array(contents, pa.binary()), *counts, pa.array(runs, _RUNS_TYPE)]

    collapsed = map_rows(
        docs, [text_or_empty().cast("binary")], collapse_batch, _RESULT_SCHEMA, carry
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> list[Run]:
    """Return the runs in an integer sequence, sorted by start and period. Three periods ensure two adjacent roots."""
    if len(symbols) < min_length:
        return []
    runs = {
        run
        for sort_keys in (symbols, -symbols)
        for run in _extend_roots(symbols, lyndon_array(sort_keys.tolist()))
    }
    long_runs = (run for run in runs if run[1] >= max(min_length, min_repeats * run[2]))
    return sorted(long_runs, key=lambda run: run[::2])


@dataclass(slots=True, eq=False)
class _LyndonGroup:
    """The ascending start positions of one Lyndon word of ``length``, as a node in a sorted doubly linked list."""

    positions: list[int]
    length: int
    lower: _LyndonGroup | None = None
    higher: _LyndonGroup | None = None

    def add_above(self, positions: list[int], length: int) -> None:
        group = _LyndonGroup(positions, length, self, self.higher)
        self.higher.lower = self.higher = group


def lyndon_array(symbols: Sequence[int]) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position, using the grouping phase of Baier's algorithm.

    Positions are initially grouped by symbol, and groups are finalized in descending order. Each finalized word is
    appended to the smaller word just before it. Words extended identically form a new group right above their old one.
    """
    head = _LyndonGroup([], 0)
    tail = _LyndonGroup([], 0)
    head.higher, tail.lower = tail, head
    positions_by_symbol = defaultdict(list)
    group_of = [head] * len(symbols)
    # For each position, the start of the not yet finalized word that ends just before it.
    prev_word_start = list(range(-1, len(symbols)))

    def split_group(parent: _LyndonGroup, positions: list[int], length: int) -> None:
        parent.add_above(positions, length)
        for position in positions:
            group_of[position] = parent.higher

    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    for symbol in sorted(positions_by_symbol, reverse=True):
        split_group(head, positions_by_symbol[symbol], 1)

    while (group := tail.lower) is not head:
        tail.lower, group.lower.higher = group.lower, tail
        n_appended = Counter()
        for position in group.positions:
            if group_of[position] is group:
                prev_word_start[position + group.length] = prev_word_start[position]
                n_appended[prev_word_start[position]] += 1
        del n_appended[-1]
        extended = defaultdict(list)
        for position, count in n_appended.items():
            extended[count, group_of[position]].append(position)
        for count, parent in sorted(extended, key=lambda group_key: -group_key[0]):
            split_group(
                parent, extended[count, parent], parent.length + count * group.length
            )
    return np.array([group.length for group in group_of], np.int64)


def longest_common_extension(symbols: np.ndarray, first: int, second: int) -> int:
    """Return the common prefix length of two suffixes. Doubling the stride keeps the cost linear in the result."""
    limit = len(symbols) - max(first, second)
    n_matched = 0
    while n_matched < limit:
        stop = min(2 * n_matched + 64, limit)
        mismatches = (
            symbols[first + n_matched : first + stop]
            != symbols[second + n_matched : second + stop]
        )
        if mismatches.any():
            return n_matched + int(mismatches.argmax())
        n_matched = stop
    return n_matched


def _extend_roots(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[Run]:
    """Yield the run around each longest Lyndon word that occurs twice in a row, extending each run only once."""
    size, run_ends = len(symbols), {}
    roots = np.flatnonzero(np.arange(size) + 2 * lengths <= size)
    next_starts = roots + lengths[roots]
    roots = roots[
        (lengths[next_starts] == lengths[roots])
        & (symbols[next_starts] == symbols[roots])
    ]
    for root, period in zip(roots.tolist(), lengths[roots].tolist()):
        if root + 2 * period <= run_ends.get(period, 0):
            continue
        if (
            forward_lce := longest_common_extension(symbols, root, root + period)
        ) >= period:
            backward_lce = longest_common_extension(
                symbols[::-1], size - root, size - root - period
            )
            run_ends[period] = root + period + forward_lce
            yield root - backward_lce, backward_lce + period + forward_lce, period


def _in_recurring_window(
    words: TokenizedTexts, window_size: int, min_count: int
) -> np.ndarray:
    """Flag words in n-grams seen at least ``min_count`` times in their text. Collisions only add false positives."""
    hashes = mix_bits(
        words.text_of[: max(len(words) - window_size + 1, 0)].astype(np.uint64)
    )
    for offset in range(window_size):
        hashes = mix_bits(
            hashes + words.codes[offset : offset + len(hashes)].view(np.uint32)
        )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] >= min_count)
    return coverage_mask(starts, starts + window_size, len(words))


def _collapse(
    text: bytes, word_offsets: np.ndarray, runs: list[Run]
) -> tuple[bytes, int]:
    starts, lengths, periods = np.array(runs).T
    is_dropped = coverage_mask(starts + periods, starts + lengths, len(word_offsets))
    bounds = [
        0,
        *np.append(word_offsets, len(text))[
            find_true_runs(is_dropped).ravel()
        ].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ), int(is_dropped.sum())
