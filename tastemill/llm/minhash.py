"""Near-duplicate detection with min-max hashing and LSH. Every match is verified by exact Jaccard similarity.

Each permutation of the shingle hashes contributes two signature values, its minimum and its maximum. Each collides
between two texts with probability equal to their Jaccard similarity, and their errors are negatively correlated, so
half the permutations give an unbiased estimate with lower variance (Ji, Li, Yan, Tian and Zhang). The signature is
split into bands, and texts that agree on a whole band share a *bucket*.

The result is equivalent to comparing all pairs in each bucket, without materializing those pairs:

1. Exact duplicates are collapsed into a single *node*.
2. Each node is compared with one leader, the most central member of its buckets. This merges large duplicate clusters.
3. A node is pruned from a bucket if too few of its shingles occur in other components for it to match any member.
   This empties large buckets that share only boilerplate. Steps 2 and 3 repeat while they are cost-effective.
4. Nodes outside a bucket's largest component are paired with the remaining members in a salted join, where a distance
   bound from compact parity sketches filters out nearly all pairs. The rest are verified, most likely matches first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.product import ranges
from tastemill.llm.batches import map_rows, slices
from tastemill.llm.bloom import BloomFilter
from tastemill.llm.columns import text_or_empty
from tastemill.llm.words import (
    TokenizedTexts,
    factorize_codes,
    mix_bits,
    encode_sort_keys,
)
from tastemill.operators.graph import label_components_by_min_id
from tastemill.operators.joins import (
    lookup,
    lookup_expanded,
    repartition_if_small,
    union_all,
)
from tastemill.operators.ranking import top_n_per_group
from tastemill.sources.scratch import materialize

# Signature values per LSH band. All of them must match for two texts to share a bucket.
BAND_VALUES = 6
# With up to this many unresolved pairs per bucket member, comparing sketches is cheaper than another round.
PAIRS_PER_BUCKET_MEMBER = 2_000
# The 64-bit words of a parity sketch. Each bit is the parity of the number of shingles that hash to it.
PARITY_COLUMNS = [f"parity_{i}" for i in range(16)]
# Candidates verified per node in the first round, and the factor by which that limit grows in each later round.
INITIAL_CANDIDATES = 8


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max LSH. Texts match if their ``shingle_words``-word shingles reach a Jaccard similarity of ``percent``.

    ``miss_rate`` is the probability that a pair right at the threshold shares no bucket. It sets the number of bands.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 50 <= self.percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, percent must lie from 50 to 99, and miss_rate between 0 and 1"
            )

    @property
    def n_permutations(self) -> int:
        """The number of hash permutations, which is half the signature length."""
        n_bands = log(self.miss_rate) / log(1 - (self.percent / 100) ** BAND_VALUES)
        return ceil(n_bands / 2) * BAND_VALUES

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return one column per text: its minima under all permutations, then its maxima. Empty sets get zeros."""
        hashes = (shingles.hashes() >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_permutations, dtype=np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(shingles.sizes)
        starts = shingles.firsts[non_empty]
        values = np.zeros((2, len(multipliers), len(shingles.sizes)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            permuted = hashes * multiplier
            values[:, i, non_empty] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        return values.reshape(2 * len(multipliers), -1)

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """Return one row per text with a bucket key per band. A permutation's min and max fall in different bands."""
        bands = self.signatures(shingles).reshape(-1, BAND_VALUES, len(shingles.sizes))
        keys = mix_bits(np.arange(len(bands), dtype=np.uint64))[:, None]
        for i in range(BAND_VALUES):
            keys = mix_bits(keys + bands[:, i])
        return keys.T.view(np.int64)


class Shingles:
    """The distinct ASCII-lowercased shingles of each text in a batch. A non-blank text that is too short has one.

    Text ``t`` has ``sizes[t]`` shingles starting at ``firsts[t]``. ``codes`` are equal if and only if the words are.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._words = words = TokenizedTexts(texts, fold_case=True)
        n_words = np.diff(words.firsts)
        starts = ranges(
            words.firsts[:-1], np.maximum(n_words - shingle_words + 1, n_words > 0)
        )
        text_ids = words.text_of[starts]
        columns = list(words.columns(starts, n_words[text_ids], shingle_words))
        shingle_codes = factorize_codes(encode_sort_keys(columns))[1]
        distinct = factorize_codes(encode_sort_keys([text_ids, shingle_codes]))[0]
        self._columns = [column[distinct] for column in columns]
        self.codes = shingle_codes[distinct]
        self.sizes = np.bincount(text_ids[distinct], minlength=len(n_words))
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per shingle that is stable across batches."""
        word_hashes = np.append(np.uint64(0), self._words.vocabulary_hashes())
        hashes = np.uint64(0)
        for column in self._columns:
            hashes = mix_bits(hashes + word_hashes[column])
        return hashes

    def n_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles for each pair of text indexes."""
        pair_ids = np.tile(np.arange(len(left)), 2)
        text_ids = np.concatenate((left, right))
        n_codes = len(self.codes)
        codes = self.codes[ranges(self.firsts[text_ids], self.sizes[text_ids])]
        keys = np.sort(np.repeat(pair_ids, self.sizes[text_ids]) * n_codes + codes)
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] // n_codes, minlength=len(left)
        )


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the connected ``component_id`` and a ``kept`` flag for each row.

    A component is identified by its lowest id, and rows with that id are kept; if all its ids are null, all rows are
    kept. A null, empty or blank text has no shingles and forms its own component. Duplicate rows match like any others,
    but sharing an id does not make dissimilar texts match. Extra columns are ignored, and empty input returns no rows.
    A task needs memory for about 30 times the size of a pair of texts.
    """
    return _flag_near_duplicates(docs, hasher)


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged.

    A Bloom filter on the dropped ids limits the anti join to possible duplicates. The other rows are not shuffled.
    """
    dropped = (
        _flag_near_duplicates(docs, hasher, "digest")
        .filter("NOT kept")
        .selectExpr("struct(doc_id, digest) AS identity")
    )
    dropped = materialize(dropped.distinct(), "dropped")
    candidates, unmatched = BloomFilter.of_all(
        dropped, F.xxhash64("identity.doc_id")
    ).split(docs, F.xxhash64("doc_id"))
    rows = candidates.select(
        F.struct("*").alias("row"), F.struct("doc_id", _digest()).alias("identity")
    )
    return unmatched.union(lookup(rows, dropped, "identity", "anti").select("row.*"))


def _flag_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash, *carry: str
) -> DataFrame:
    """Return the output of :func:`find_near_duplicates` plus the signature columns listed in ``carry``."""
    signatures = materialize(_compute_signatures(docs, hasher), "signatures")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_no").alias("node"),
            F.first("n_shingles").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = materialize(nodes, "nodes")
    collisions = _find_bucket_collisions(nodes)
    labels = _ComponentFinder(
        _fetch_node_texts(docs, nodes.join(collisions, "node", "semi")), hasher
    ).components(collisions)

    labelled = lookup(
        signatures.drop("buckets"),
        _with_component_labels(nodes.select("digest", "node"), labels),
        "digest",
    )
    members = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(label, row_no) AS label", *carry
    )
    members = materialize(members, "members")
    assignments = lookup(
        members,
        members.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        "label",
    )
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        *carry,
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _compute_signatures(docs: DataFrame, hasher: MinMaxHash) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        shingles = Shingles(texts, hasher.shingle_words)
        buckets = hasher.buckets(shingles)
        offsets = np.arange(0, buckets.size + 1, buckets.shape[1], np.int32)
        return [
            pa.array(shingles.sizes),
            pa.ListArray.from_arrays(offsets, buckets.ravel()),
        ]

    rows = docs.select(
        "doc_id", _digest(), text_or_empty().cast("binary").alias("text")
    )
    signatures = map_rows(
        rows,
        [F.col("text")],
        hash_batch,
        "n_shingles BIGINT, buckets ARRAY<BIGINT>",
        ["doc_id", "digest"],
    )
    return signatures.withColumn("row_no", F.monotonically_increasing_id())


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Materialize a row per ``node`` and shared ``bucket``, with its ``size`` and other-member count ``n_mates``."""
    members = nodes.selectExpr("node", "size", "explode(buckets) AS bucket")
    shared = materialize(
        members.groupBy("bucket")
        .agg(F.expr("count(*) - 1 AS n_mates"))
        .filter("n_mates > 0"),
        "buckets",
    )
    return materialize(lookup_expanded(members, shared, "bucket"), "seats")


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize the ``text`` of each ``node``. A Bloom filter removes most other texts before the shuffle."""
    node_keys = materialize(nodes.select("digest", "node"), "wanted")
    rows = docs.select(_digest(), text_or_empty().cast("binary").alias("text"))
    candidates, _ = BloomFilter.of_all(node_keys, F.xxhash64("digest")).split(
        rows, F.xxhash64("digest")
    )
    return materialize(
        candidates.dropDuplicates(["digest"])
        .join(node_keys, "digest")
        .select("text", "node"),
        "texts",
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``label`` to the component label of each row's node, defaulting to the node itself."""
    return (
        df.drop("label")
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )


class _ComponentFinder:
    """Finds connected components among nodes that share a bucket, tracking the pairs already compared."""

    def __init__(self, texts: DataFrame, hasher: MinMaxHash):
        self._texts, self._hashing = texts, hasher
        self._verdicts: list[DataFrame] = []
        self._labels: DataFrame | None = None

    def components(self, members: DataFrame) -> DataFrame:
        """Return the component ``label`` of each ``node`` that is connected to a lower-numbered node."""
        members = members.withColumn("label", F.col("node"))
        n_pairs = inf
        while True:
            self._compare(self._with_leaders(members))
            members = _find_unresolved_buckets(
                _with_component_labels(members, self._labels)
            )
            if members.isEmpty():
                return self._labels
            sketches = self._outlines(members)
            members = _find_unresolved_buckets(self._within_reach(members, sketches))
            prev_n_pairs, (n_members, n_pairs) = (
                n_pairs,
                members.selectExpr("count(*)", "sum(double(n_outsiders))").first(),
            )
            if not n_members:
                return self._labels
            if (
                n_pairs <= PAIRS_PER_BUCKET_MEMBER * n_members
                or 2 * n_pairs > prev_n_pairs
            ):
                return self._settle(members, sketches)

    def _settle(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Verify the remaining candidates in growing batches, until the components merge or no candidates are left."""
        limit = INITIAL_CANDIDATES
        while True:
            candidates = top_n_per_group(
                self._with_rivals(members, sketches),
                ["node"],
                ["distance", "peer"],
                limit,
                "place",
            )
            candidates = materialize(candidates, "rivals")
            if max_rank := candidates.agg(F.max("place")).first()[0]:
                self._compare(candidates.select("node", "peer"))
            if max_rank != limit:
                return self._labels
            members = _find_unresolved_buckets(
                _with_component_labels(members, self._labels)
            )
            limit = limit * INITIAL_CANDIDATES

    def _with_leaders(self, members: DataFrame) -> DataFrame:
        """Pair each ``node`` with the uncompared ``peer`` in another component that leads the most of its buckets."""
        centrality = members.groupBy("node").agg(F.sum("n_mates").alias("standing"))
        leaders = (
            members.join(centrality, "node")
            .groupBy("bucket")
            .agg(F.expr("max(struct(standing, node, label)) AS leader"))
        )
        leader_pairs = lookup(members, leaders, "bucket", "inner").filter(
            "label != leader.label"
        )
        counts = self._untried(
            leader_pairs.groupBy("node", F.col("leader.node").alias("peer")).count()
        )
        return materialize(
            counts.groupBy("node").agg(
                F.expr("max_by(peer, struct(count, peer)) AS peer")
            ),
            "followers",
        )

    def _outlines(self, members: DataFrame) -> DataFrame:
        """Count (``n_shared``) and sketch (``PARITY_COLUMNS``) the shingles each node shares with other components."""
        shingle_words = self._hashing.shingle_words

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                shingles = Shingles(batch["text"], shingle_words)
                exploded = batch.select(["node", "label"]).take(
                    np.repeat(np.arange(len(batch)), shingles.sizes)
                )
                yield exploded.append_column(
                    "shingle", pa.array(shingles.hashes().view(np.int64))
                )

        texts = self._texts.join(
            members.select("node", "label").distinct(), "node"
        ).select("text", "node", "label")
        node_shingles = materialize(
            texts.mapInArrow(
                explode_shingles, "node BIGINT, label BIGINT, shingle BIGINT"
            ),
            "shingles",
        )
        cross_component = (
            node_shingles.groupBy("shingle")
            .agg(F.expr("min(label) < max(label) AS crosses"))
            .filter("crosses")
        )
        shared = lookup(
            node_shingles,
            materialize(cross_component.select("shingle"), "crossing"),
            "shingle",
            "semi",
        )
        bits = shared.selectExpr(
            "node",
            f"(shingle >>> 6) % {len(PARITY_COLUMNS)} AS word",
            "1L << int(shingle & 63) AS bit",
        )
        parities = (
            F.expr(f"bit_xor(if(word = {word}, bit, 0)) AS {name}")
            for word, name in enumerate(PARITY_COLUMNS)
        )
        return materialize(
            bits.groupBy("node").agg(F.count("*").alias("n_shared"), *parities),
            "outlines",
        )

    def _within_reach(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Prune members that cannot match in their bucket. Shared shingles bound a matching peer's size by ``room``."""
        percent = self._hashing.percent
        eligible = members.join(sketches.select("node", "n_shared"), "node").filter(
            f"100 * n_shared >= {percent} * size"
        )
        eligible = eligible.withColumn(
            "room", F.expr(f"n_shared * {100 + percent} div {percent} - size")
        )
        bounds = eligible.groupBy("bucket").agg(
            F.min("size").alias("least_size"), F.max("room").alias("most_room")
        )
        with_bounds = lookup(eligible, bounds, "bucket", "inner", skewed_like=members)
        return with_bounds.filter("room >= least_size AND size <= most_room").select(
            *members.columns
        )

    def _with_rivals(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return uncompared candidate pairs. ``distance`` is a lower bound on the size of their symmetric difference.

        Every unshared shingle is in that difference, as is at least one shingle per bit in which the sketches differ.
        """
        percent = self._hashing.percent
        sketched = members.join(sketches, "node")
        minority = sketched.filter("label != main_label").select(
            "bucket", F.struct("*").alias("rival")
        )
        joined = lookup(
            repartition_if_small(sketched, "node"),
            materialize(minority, "outsiders"),
            "bucket",
            "inner",
            members,
        )
        hamming_sql = " + ".join(
            f"bit_count({name} ^ rival.{name})" for name in PARITY_COLUMNS
        )
        pairs = joined.filter("label = main_label OR label < rival.label").selectExpr(
            "rival.node AS node",
            "node AS peer",
            "size + rival.size AS sizes",
            f"greatest(size - n_shared + rival.size - rival.n_shared + {hamming_sql}, abs(size - rival.size)) AS distance",
        )
        return self._untried(
            pairs.filter(
                f"{100 + percent} * distance <= {100 - percent} * sizes"
            ).distinct()
        )

    def _untried(self, pairs: DataFrame) -> DataFrame:
        if not self._verdicts:
            return pairs
        compared = union_all(self._verdicts).selectExpr(
            "stack(2, node, peer, peer, node) AS (node, peer)"
        )
        return pairs.join(compared, ["node", "peer"], "anti")

    def _compare(self, pairs: DataFrame) -> None:
        """Verify ``pairs`` by exact Jaccard similarity on unhashed shingles, and merge the components that match."""
        shingle_words = self._hashing.shingle_words
        percent = self._hashing.percent

        def verify_pairs(longer: pa.Array, shorter: pa.Array) -> list[pa.Array]:
            encoded = pc.dictionary_encode(pa.concat_arrays([longer, shorter]))
            shingles = Shingles(encoded.dictionary, shingle_words)
            text_ids = encoded.indices.to_numpy().reshape(2, -1)
            n_common = shingles.n_common(*text_ids)
            return [
                pa.array(
                    100 * n_common
                    >= percent * (shingles.sizes[text_ids].sum(axis=0) - n_common)
                )
            ]

        with_text = lookup(
            repartition_if_small(pairs, "node"),
            self._texts,
            "node",
            "inner",
            skewed_like=pairs,
        )
        text_pairs = lookup(
            with_text,
            self._texts.toDF("peer_text", "peer"),
            "peer",
            "inner",
            skewed_like=pairs,
        )
        texts = [
            F.expr(f"if(length(text) {op} length(peer_text), text, peer_text)")
            for op in (">=", "<")
        ]
        self._verdicts.append(
            materialize(
                map_rows(
                    text_pairs, texts, verify_pairs, "linked BOOLEAN", ["node", "peer"]
                ),
                "verdicts",
            )
        )
        self._labels = label_components_by_min_id(
            self._verdicts[-1].filter("linked"), self._labels
        )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Materialize the members of buckets that span several components, adding ``main_label`` and ``n_outsiders``."""
    members = materialize(members.drop("main_label", "n_outsiders"), "seats")
    bucket_stats = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(label, struct(count, label)) AS main_label"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
        )
    )
    return materialize(
        lookup(members, bucket_stats.filter("n_outsiders > 0"), "bucket", "inner"),
        "contested",
    )
