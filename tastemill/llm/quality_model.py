"""A quality classifier: a factorization machine (Rendle, 2010) over hashed words, text statistics and metadata.

Each feature has a weight and a low-dimensional latent vector, and each pairwise interaction is the dot product of two
such vectors. The sum over all pairs is ``((sum of vectors)^2 - sum of squared vectors) / 2``, so scoring a document
is linear in its number of features.

Training runs on the executors with parameter averaging: in each pass, every shard updates the current parameters with
Adagrad, and the results are averaged. Only the fixed-size parameters are collected to the driver.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tastemill.llm.batches import map_rows
from tastemill.llm.columns import text_or_empty
from tastemill.sources.files import FileSystem

WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**10
RANK = 8
# Each statistic is used both as a continuous feature and one-hot encoded into this many bins.
N_RANGES = 10

N_SHARDS = 8
BATCH_ROWS = 32
MIN_STEPS = 20
# Learning rate and L2 penalty for a feature's weight and factors. Only features present in a mini-batch are decayed.
LEARNING_RATE = np.array([0.2] + [0.1] * RANK, np.float32)
DECAY = np.array([0.01] + [0.2] * RANK, np.float32)

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&|<>",
    string.punctuation,
    "\n",
)
_IN_CLASS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES],
    np.int64,
)
N_STATISTICS = len(_CHARACTER_CLASSES) + 8

# Feature vector layout: bias, statistics, binned statistics, metadata, words.
_RANGE_OFFSET = 1 + N_STATISTICS
_METADATA_OFFSET = _RANGE_OFFSET + N_STATISTICS * N_RANGES
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
N_FEATURES = _WORD_OFFSET + WORD_BUCKETS


def features(
    text: bytes, metadata_buckets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and values of a document's sparse feature vector. Word features are L2-normalized."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    buckets, counts = np.unique(
        (hashes % WORD_BUCKETS).astype(np.int32), return_counts=True
    )
    statistics = _text_statistics(text, hashes, counts)
    bins = np.arange(N_STATISTICS) * N_RANGES + np.minimum(
        statistics * N_RANGES, N_RANGES - 1
    ).astype(int)
    indicators = np.append(
        _RANGE_OFFSET + bins, _METADATA_OFFSET + np.array(metadata_buckets, int)
    )
    indexes = np.concatenate(
        [np.arange(_RANGE_OFFSET), indicators, _WORD_OFFSET + buckets]
    )
    values = np.concatenate(
        [
            [1],
            statistics,
            np.ones(len(indicators)),
            np.sqrt(counts / max(len(words), 1)),
        ]
    )
    return indexes.astype(np.int32), values.astype(np.float32)


def _text_statistics(
    text: bytes, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute structural text statistics in [0, 1]. The square root spreads out the ratios, which are mostly small."""
    n_words = max(len(hashes), 1)
    lines = [line for line in text.split(b"\n") if line]
    trigrams = np.sort(hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])
    ratios = [
        *_IN_CLASS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(word_counts == 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return np.minimum(
        [*np.sqrt(ratios), len(text) / n_words / 16, np.log2(n_words) / 16], 1.0
    )


def _extract_features(texts: pa.Array, bucket_lists: pa.Array) -> list[pa.Array]:
    indexes, values = zip(*map(features, texts.to_pylist(), bucket_lists.to_pylist()))
    return [
        pa.array(indexes, pa.list_(pa.int32())),
        pa.array(values, pa.list_(pa.float32())),
    ]


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    hashes = (
        F.xxhash64(F.lit(i), F.expr(expression).cast("string"))
        for i, expression in enumerate(metadata)
    )
    buckets = F.array(
        *(F.pmod(value_hash, F.lit(METADATA_BUCKETS)) for value_hash in hashes)
    )
    return [text_or_empty().cast("binary"), buckets.cast("array<int>")]


class FeatureBatch:
    """The model's forward pass over a batch of documents, given as lists of feature indexes and values."""

    def __init__(
        self, parameters: np.ndarray, index_lists: pa.Array, value_lists: pa.Array
    ):
        self.indexes = index_lists.flatten().to_numpy()
        self._values = value_lists.flatten().to_numpy()[:, None]
        self._lengths = index_lists.value_lengths().to_numpy()
        starts = np.cumsum(self._lengths) - self._lengths
        self._terms = parameters[self.indexes] * self._values
        self._sums = np.add.reduceat(self._terms, starts)
        sum_of_squares = np.add.reduceat(
            np.square(self._terms[:, 1:]).sum(axis=1), starts
        )
        self.logits = (
            self._sums[:, 0]
            + (np.square(self._sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        )

    @property
    def probabilities(self) -> np.ndarray:
        """The predicted probability of label 1 for each document."""
        return (1 + np.tanh(self.logits.astype(np.float64) / 2)) / 2

    def gradients(self, labels: np.ndarray) -> np.ndarray:
        """For each entry of ``indexes``, return its document's log loss gradient w.r.t. that feature's parameters."""
        logit_grads = np.repeat(self._sums, self._lengths, axis=0) - self._terms
        logit_grads[:, 0] = 1
        return (
            logit_grads
            * self._values
            * np.repeat(self.probabilities - labels, self._lengths)[:, None]
        )


def _train_shard(
    initial_params: np.ndarray, seed: tuple[int, ...], examples: pa.Table
) -> pa.Table:
    """Run one Adagrad pass over a shard. Small shards are repeated to reach ``MIN_STEPS`` steps."""
    examples = examples.sort_by("doc_id").combine_chunks().to_batches()[0]
    parameters = initial_params.copy()
    sum_sq_grads = np.ones_like(initial_params)
    order = np.random.default_rng(seed).permutation(len(examples))
    for row_indexes in np.resize(
        order,
        (max(-(-len(order) // BATCH_ROWS), MIN_STEPS), min(BATCH_ROWS, len(order))),
    ):
        rows = examples.take(row_indexes)
        batch = FeatureBatch(parameters, rows["indexes"], rows["values"])
        active_features, inverse = np.unique(batch.indexes, return_inverse=True)
        grad_sums = [
            np.bincount(inverse, column)
            for column in batch.gradients(rows["label"].to_numpy()).T
        ]
        gradient = np.stack(grad_sums, axis=1) + DECAY * parameters[active_features]
        sum_sq_grads[active_features] += np.square(gradient)
        parameters[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[active_features])
        )
    return pa.table(
        {
            "shard": examples["shard"][:1],
            "n_rows": [len(examples)],
            "parameters": [parameters.tobytes()],
        }
    )


def _train_pass(
    examples: DataFrame, initial_params: np.ndarray, seed: tuple[int, ...]
) -> np.ndarray:
    """Train each shard and average the parameters, weighted by shard size. Return zeros if there are no shards."""
    trained = examples.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(initial_params, seed, shard),
        "shard INT, n_rows BIGINT, parameters BINARY",
    )
    if not (shards := sorted(trained.collect())):
        return np.zeros_like(initial_params)
    shard_params = [
        np.frombuffer(shard.parameters, np.float32).reshape(initial_params.shape)
        for shard in shards
    ]
    return np.average(
        shard_params, axis=0, weights=[shard.n_rows for shard in shards]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: a weight and ``RANK`` factors per feature, plus the SQL expressions that extract metadata."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 20_000,
        n_passes: int = 4,
        seed: int = 0,
    ) -> QualityModel:
        """Train on ``labels`` (``doc_id``, ``label`` of 0 or 1), sampling at most ``max_examples`` ids by hash.

        Each SQL expression in ``metadata`` is a categorical feature, with null as its own category. Null labels, null
        ids and labels without a document are ignored and do not count toward the limit. Multiple labels for an id are
        averaged; if it has multiple texts, the first in byte order is used. With no examples, all scores are 0.5.
        The model does not depend on how the inputs are partitioned.
        """
        examples = (
            _build_training_set(docs, labels, metadata, max_examples, seed)
            .repartition(N_SHARDS, "shard")
            .persist()
        )
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.02, (N_FEATURES, 1 + RANK))
            .astype(np.float32)
        )
        parameters[:, 0] = 0
        try:
            for epoch in range(n_passes):
                parameters = _train_pass(examples, parameters, (seed, epoch))
        finally:
            examples.unpersist()
        return cls(parameters, tuple(metadata))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file. An existing file is replaced only after the write completes."""
        parameters = base64.b64encode(self.parameters.astype("<f4").tobytes()).decode()
        FileSystem(spark, path).replace_json(
            path, {"metadata": self.metadata, "parameters": parameters}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. Scoring executes its metadata SQL, so load only trusted files."""
        payload = FileSystem(spark, path).read_json(path)
        parameters = np.frombuffer(base64.b64decode(payload["parameters"]), "<f4")
        return cls(parameters.reshape(N_FEATURES, 1 + RANK), tuple(payload["metadata"]))

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns and a ``score`` in [0, 1] for each row's full text, without a shuffle.

        A null text is scored as empty, duplicate rows get the same score, and empty input returns no rows.
        """
        parameters = self.parameters

        def predict(texts: pa.Array, bucket_lists: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    FeatureBatch(
                        parameters, *_extract_features(texts, bucket_lists)
                    ).probabilities
                )
            ]

        return map_rows(
            docs, _input_columns(self.metadata), predict, "score DOUBLE", carry
        )


def _build_training_set(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Return up to ``limit`` rows of ``doc_id, label, shard, indexes, values``. The limit also bounds the broadcast."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = mean_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(limit)
    contents = docs.select("doc_id", *_input_columns(metadata)).toDF(
        "doc_id", "text", "buckets"
    )
    labelled = contents.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "label").agg(
        F.min(F.struct("text", "buckets")).alias("content")
    )
    sharded = deduplicated.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(N_SHARDS))
    )
    inputs = [F.col("content.text"), F.col("content.buckets")]
    output_schema = "indexes ARRAY<INT>, values ARRAY<FLOAT>"
    return map_rows(
        sharded, inputs, _extract_features, output_schema, ["doc_id", "label", "shard"]
    )
