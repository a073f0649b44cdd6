"""Exact counting of frequent phrases using a weighted de Bruijn graph of the corpus.

Only maximum-length phrases are counted directly from the text. Each is an *edge*, weighted by its count, between two
overlapping *nodes*: its prefix (all but the last word) and its suffix (all but the first). A *segment* is the text
between phrase delimiters.

1. Each task aggregates the edges of a batch of texts and compacts unary paths, so a chain of edges takes one word
   per edge to store. Spark then aggregates identical paths: a passage repeated across a third of the corpus is
   reduced to one row per batch, and then to a single row.
2. Every occurrence of a shorter phrase is either followed by another word or ends its segment. A node's count is
   therefore its total outgoing weight plus the number of segments ending there. Applying this rule repeatedly gives
   the counts down to single words.

For step 2, edges and segment suffixes are range-partitioned into roughly equal ranges, using a sort key that keeps
common prefixes together. Each range computes final counts for the phrases it fully contains and emits only the
frequent ones. Phrases that span ranges are emitted as partial counts, which Spark sums. No phrase is filtered out
before its total count is known, and words are compared exactly: hashes only determine partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tastemill.kernels.product import ranges
from tastemill.llm.batches import coalesce_batches
from tastemill.llm.columns import decodable_text
from tastemill.llm.words import TokenizedTexts, factorize_codes, encode_sort_keys
from tastemill.operators.ranking import add_row_numbers
from tastemill.session import Setting
from tastemill.sources.scratch import materialize

# Delimiters end a segment, and phrases never span segments. Blanks separate words within a segment.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
UNKNOWN_LANGUAGE = "und"

# Target bytes of path text per range. The task processing a range needs roughly 60 times this much memory.
RANGE_BYTES = Setting("spark.tastemill.rangeBytes", 3 * 2**20)
# Only the range boundaries are broadcast. At this limit they take 256 MiB and cover 100 TB of paths.
MAX_RANGES = 2**25
SAMPLES_PER_RANGE = 64
# An edge's 63-bit sort key holds the language hash bits followed by the hash bits of each word.
LANGUAGE_BITS = 5
KEY_BITS = 63
MAX_ORDER = 8

_PATHS_SCHEMA = "lang STRING, words STRING, n_words INT, weight BIGINT, n_ends BIGINT"
_COUNTS_SCHEMA = "lang STRING, phrase STRING, n_words INT, count BIGINT"


@dataclass(frozen=True)
class PhraseGraph:
    """A de Bruijn graph with ``order`` words per edge, stored as a DataFrame of compacted ``paths``.

    Each path has a ``lang``, its text (``words``), its length (``n_words``), the ``weight`` it contributes to each of
    its edges, and the number of segments that end with it (``n_ends``). A segment shorter than ``order`` words is
    stored as a path with no edges.
    """

    paths: DataFrame
    order: int

    @classmethod
    def of(cls, docs: DataFrame, order: int = 5) -> PhraseGraph:
        """Build the graph from the ``text`` and ``lang`` columns, lowercasing ASCII letters in the text.

        Null text is treated as empty and a null ``lang`` as ``und``.
        """
        if not 2 <= order <= MAX_ORDER:
            raise ValueError(f"an edge must have from 2 to {MAX_ORDER} words")

        def build_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, batch in _batch_by_language(batches):
                yield _with_language(
                    lang,
                    build_unary_paths(
                        TokenizedTexts(
                            batch["text"], PHRASE_DELIMITERS + BLANKS, fold_case=True
                        ),
                        order,
                    ),
                )

        lang = F.make_valid_utf8(F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)))
        paths = docs.select(
            decodable_text().alias("text"), lang.alias("lang")
        ).mapInArrow(build_paths, _PATHS_SCHEMA)
        sum_exprs = (F.sum(name).alias(name) for name in ("weight", "n_ends"))
        return cls(
            materialize(
                paths.groupBy("words", "lang", "n_words").agg(*sum_exprs), "paths"
            ),
            order,
        )

    def phrase_counts(self, min_count: int) -> DataFrame:
        """Count all phrases of up to ``order`` words that occur at least ``min_count`` times.

        The output columns are ``lang, phrase, n_words, count``. The result includes the empty phrase, whose count is
        the total number of words in its language.
        """
        boundaries = self.paths.sparkSession.sparkContext.broadcast(
            self._range_borders()
        )
        order = self.order

        def serialize_edges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, paths in _batch_by_language(batches):
                yield _with_language(
                    lang,
                    _WeightedEdges.along(paths, lang, order).packets(boundaries.value),
                )

        def count_phrases(packets: pa.Table) -> pa.Table:
            lang = packets["lang"][0].as_py()
            edges = _WeightedEdges.unpacked(packets["packet"].to_pylist(), lang, order)
            return pa.Table.from_batches(
                _with_language(lang, columns) for columns in edges.counts(min_count)
            )

        packets = self.paths.mapInArrow(
            serialize_edges, "lang STRING, range BIGINT, packet BINARY"
        )
        partial_counts = packets.groupBy("lang", "range").applyInArrow(
            count_phrases, _COUNTS_SCHEMA
        )
        counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
            F.sum("count").alias("count")
        )
        try:
            return materialize(
                counts.filter(F.col("count") >= min_count), "phrase_counts"
            )
        finally:
            boundaries.destroy()

    def _range_borders(self) -> np.ndarray:
        """Sample the edges to choose each range's start key. Boundaries affect load balancing, never the counts."""
        n_bytes, estimated_edges = self.paths.selectExpr(
            "sum(octet_length(words))", "sum(n_words)"
        ).first()
        n_ranges = min(
            ceil((n_bytes or 0) / RANGE_BYTES.of(self.paths.sparkSession)), MAX_RANGES
        )
        if n_ranges <= 1:
            return np.empty(0, np.int64)
        stride = max(estimated_edges // (n_ranges * SAMPLES_PER_RANGE), 1)
        order = self.order
        sampled_paths = self.paths.withColumn(
            "first", F.pmod(F.xxhash64("words"), F.lit(stride))
        ).filter("first < n_words")
        positions = sampled_paths.withColumn("words", F.split("words", " ")).selectExpr(
            "*", f"explode(sequence(first, n_words - 1, {stride})) AS at"
        )
        sample = positions.selectExpr(
            f"array_join(slice(words, int(at) + 1, {order}), ' ') AS words", "lang"
        )

        def compute_sort_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, batch in _batch_by_language(batches):
                edges = _WeightedEdges.spelled(
                    batch["words"], np.ones(len(batch), np.int64), lang, order
                )
                yield pa.record_batch({"key": np.repeat(edges.keys, edges.weights)})

        numbered = add_row_numbers(
            materialize(
                sample.mapInArrow(compute_sort_keys, "key BIGINT"), "flow_sample"
            ),
            ["key"],
            "place",
        )
        step = max(estimated_edges // (stride * n_ranges), 1)
        return np.unique(
            numbered.filter(f"place % {step} = {step - 1}")
            .select("key")
            .toArrow()["key"]
        )


def build_unary_paths(words: TokenizedTexts, order: int) -> dict[str, pa.Array]:
    """Build the compacted graph for one batch, returning ``words, n_words, weight, n_ends`` for each path."""
    segment_bounds = np.unique(
        np.searchsorted(words.offsets, np.flatnonzero(words.marks(PHRASE_DELIMITERS)))
    )
    segment_starts = segment_bounds[:-1]
    segment_lengths = np.diff(segment_bounds)
    is_short = segment_lengths < order
    compacted_paths = _compact_paths(
        words.codes, segment_starts[~is_short], segment_lengths[~is_short], order
    )

    starts = segment_starts[is_short]
    lengths = segment_lengths[is_short]
    unique_indices, group_ids = factorize_codes(
        encode_sort_keys(words.columns(starts, lengths, order - 1))
    )
    short_paths = (
        starts[unique_indices],
        lengths[unique_indices],
        np.bincount(group_ids),
        np.bincount(group_ids),
    )

    starts, lengths, weights, n_ends = map(
        np.concatenate, zip(compacted_paths, short_paths)
    )
    path_texts = words.phrases(starts, lengths).cast(pa.string())
    return {
        "words": path_texts,
        "n_words": lengths.astype(np.int32),
        "weight": weights,
        "n_ends": n_ends,
    }


def _compact_paths(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, ...]:
    """Return the start word index, word count, weight and number of ending segments for each unary path.

    Each segment must contain at least one edge and is treated as a walk that *visits* a sequence of nodes. A node is
    internal to a path if its in-degree and out-degree are both 1 and no walk starts or ends there. Any walk that takes
    a path's first edge therefore traverses the whole path.
    """
    n_visits = lengths - order + 2
    last_visits = np.cumsum(n_visits) - 1
    word_indices = ranges(starts, n_visits)
    nodes, node_ids = factorize_codes(
        encode_sort_keys(codes[word_indices + offset] for offset in range(order - 1))
    )

    source_visits = np.delete(np.arange(len(node_ids)), last_visits)
    unique_indices, edge_ids = factorize_codes(
        encode_sort_keys([node_ids[source_visits], node_ids[source_visits + 1]])
    )
    visit_by_edge = source_visits[unique_indices]
    edge_by_visit = np.zeros(len(node_ids), np.int64)
    edge_by_visit[source_visits] = edge_ids
    weights = np.bincount(edge_ids)
    n_ends = np.bincount(edge_by_visit[last_visits - 1], minlength=len(unique_indices))

    out_degree, in_degree = (
        np.bincount(node_ids[visit_by_edge + offset], minlength=len(nodes))
        for offset in (0, 1)
    )
    is_junction = (out_degree != 1) | (in_degree != 1)
    is_junction[node_ids[last_visits]] = is_junction[
        node_ids[last_visits - n_visits + 1]
    ] = True

    first_edges = np.flatnonzero(is_junction[node_ids[visit_by_edge]])
    junction_visits = np.flatnonzero(is_junction[node_ids])
    path_starts = visit_by_edge[first_edges]
    path_ends = junction_visits[np.searchsorted(junction_visits, path_starts, "right")]
    return (
        word_indices[path_starts],
        path_ends - path_starts + order - 1,
        weights[first_edges],
        n_ends[edge_by_visit[path_ends - 1]],
    )


class _WeightedEdges:
    """Distinct edges and segment suffixes with summed ``weights``, sorted so that common prefixes are adjacent."""

    def __init__(
        self,
        words: TokenizedTexts,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        lang: str,
        order: int,
    ):
        codes = encode_sort_keys(words.columns(starts, lengths, order))
        sort_indices = np.argsort(codes)
        group_starts = np.flatnonzero(np.diff(codes[sort_indices], prepend=-1))
        self.words = words
        self.weights = np.add.reduceat(weights[sort_indices], group_starts)
        self.starts = starts[sort_indices[group_starts]]
        self.lengths = lengths[sort_indices[group_starts]]
        self.columns = list(words.columns(self.starts, self.lengths, order))

        # Divide the key bits evenly among the words, giving the remainder to the first word.
        self.word_bits = [(KEY_BITS - LANGUAGE_BITS) // order] * order
        self.word_bits[0] += (KEY_BITS - LANGUAGE_BITS) % order
        hashes = np.append(0, words.vocabulary_hashes().view(np.int64))
        self.keys = np.int64(xxh3_64_intdigest(lang.encode()) % 2**LANGUAGE_BITS)
        for column, n_bits in zip(self.columns, self.word_bits):
            self.keys = self.keys << n_bits | hashes[column] & 2**n_bits - 1

    @classmethod
    def along(cls, paths: pa.RecordBatch, lang: str, order: int) -> _WeightedEdges:
        """Expand compacted paths into their edges, plus the shorter suffixes of any segments that end with them."""
        words = TokenizedTexts(paths["words"])
        lengths = np.minimum(
            words.firsts[1:][words.text_of] - np.arange(len(words)), order
        )
        path_weights, n_ends = (
            paths[name].to_numpy()[words.text_of] for name in ("weight", "n_ends")
        )
        weights = np.where(lengths == order, path_weights, n_ends)
        starts = np.flatnonzero(weights)
        return cls(words, starts, lengths[starts], weights[starts], lang, order)

    @classmethod
    def spelled(
        cls, phrases: pa.Array, weights: np.ndarray, lang: str, order: int
    ) -> _WeightedEdges:
        """Build from phrase strings, each representing one edge or segment suffix."""
        words = TokenizedTexts(phrases)
        return cls(
            words, words.firsts[:-1], np.diff(words.firsts), weights, lang, order
        )

    @classmethod
    def unpacked(cls, packets: list[bytes], lang: str, order: int) -> _WeightedEdges:
        """Deserialize and merge packets produced by :meth:`packets`."""
        decompress = zstandard.ZstdDecompressor().decompress
        texts, _, weights = zip(
            *(decompress(packet).partition(b".") for packet in packets)
        )
        words = TokenizedTexts(pa.array([b"\n".join(texts)], pa.large_binary()))
        line_bounds = np.searchsorted(words.offsets, np.flatnonzero(words.marks(b"\n")))
        return cls(
            words,
            line_bounds[:-1],
            np.diff(line_bounds),
            np.frombuffer(b"".join(weights), "<i8"),
            lang,
            order,
        )

    def packets(self, boundaries: np.ndarray) -> dict[str, pa.Array]:
        """Serialize to one compressed ``packet`` per ``range``: newline-separated phrases, a period, then weights."""
        sort_indices = np.argsort(self.keys)
        range_ids, range_starts = np.unique(
            np.searchsorted(boundaries, self.keys[sort_indices], "right"),
            return_index=True,
        )
        offsets = np.append(range_starts, len(sort_indices))
        weights = self.weights[sort_indices].astype("<i8")
        phrases = pa.LargeListArray.from_arrays(
            offsets,
            self.words.phrases(self.starts[sort_indices], self.lengths[sort_indices]),
        )
        texts = pc.binary_join(phrases, pa.scalar(b"\n", pa.large_binary())).to_pylist()
        compress = zstandard.ZstdCompressor().compress
        packets = [
            compress(text + b"." + weights[start:stop].tobytes())
            for text, (start, stop) in zip(texts, pairwise(offsets))
        ]
        return {"range": range_ids, "packet": pa.array(packets, pa.binary())}

    def counts(self, min_count: int) -> Iterator[dict[str, pa.Array]]:
        """For each phrase length, yield counts of phrases that are frequent in this range or may span other ranges.

        Counts are rolled up from longest to shortest: a phrase's count is the sum of the counts of its one-word
        extensions plus the number of segments that end with it.
        """
        common_prefix_lengths = np.zeros(len(self.keys), np.int8)
        matches_previous = np.arange(len(self.keys)) > 0
        for column in self.columns:
            matches_previous &= column == np.roll(column, 1)
            common_prefix_lengths += matches_previous
        common_prefix_lengths[0] = -1
        row_indices = np.arange(len(self.keys))
        counts = self.weights
        for n_words in reversed(range(len(self.columns) + 1)):
            group_starts = np.flatnonzero(common_prefix_lengths[row_indices] < n_words)
            row_indices = row_indices[group_starts]
            counts = np.add.reduceat(counts, group_starts)
            prefix_keys = self.keys[row_indices] >> sum(self.word_bits[n_words:])
            at_boundary = (prefix_keys == prefix_keys.min()) | (
                prefix_keys == prefix_keys.max()
            )
            emit_mask = ((counts >= min_count) | at_boundary) & (
                self.lengths[row_indices] >= n_words
            )
            lengths = np.full(emit_mask.sum(), n_words, np.int32)
            phrases = self.words.phrases(
                self.starts[row_indices[emit_mask]], lengths
            ).cast(pa.string())
            yield {"phrase": phrases, "n_words": lengths, "count": counts[emit_mask]}


def _batch_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Regroup rows into single-language batches of bounded size, yielding ``(lang, batch)`` pairs."""
    for batch in coalesce_batches(batches):
        batch = batch.sort_by("lang")
        lang_runs = pc.run_end_encode(batch["lang"])
        for lang, (start, stop) in zip(
            lang_runs.values.to_pylist(), pairwise([0, *lang_runs.run_ends.to_pylist()])
        ):
            yield lang, batch.slice(start, stop - start)


def _with_language(lang: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "lang", pa.repeat(lang, len(batch)))
