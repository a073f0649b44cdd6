"""Exact similarity search over sparse user or movie vectors.

Vectors are in long format, one row per entry: ``id``, ``key``, ``weight`` (L2-normalised per vector) and ``size``
(the vector's number of keys). If a ``scope`` column is present, vectors are compared only within the same scope.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import clip, jaccard_index
from tastemill.kernels import matches
from tastemill.kernels.sweep import TopKCombiner, EntrySumCombiner, Combiner
from tastemill.operators.crowds import RankedHotKeyIndex, find_hot_keys, cap_duplicates
from tastemill.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_if_large,
    union_all,
)
from tastemill.operators.rules import SimilarityRule
from tastemill.operators.tiles import (
    LIST_SCHEMA,
    MERGE_FAN_IN,
    partition_into_tiles,
    keep_top_n,
    pack_lists,
    unpack_lists,
)
from tastemill.session import BLOCK_ENTRIES, HOT_GROUP_SIZE, SHARD_ENTRIES
from tastemill.sources.scratch import materialize

OVERLAP_SCHEMA = "scope INT, id BIGINT, other_id BIGINT, size BIGINT, other_size BIGINT, n_common BIGINT, dot DOUBLE"
PAIR_OVERLAP_SCHEMA = "id BIGINT, other_id BIGINT, n_common BIGINT, dot DOUBLE"

# A hot key's posting list is first read to depth k + FIRST_DEPTH. Each further pass multiplies the depth by DEEPENING.
FIRST_DEPTH = 200
DEEPENING = 16


@dataclass(frozen=True)
class SizeBounds:
    """Upper bounds on the entry counts of a set of vectors: in total, per vector and per key."""

    n_entries: int
    longest_vector: int
    largest_key: int

    @classmethod
    def of(cls, vectors: DataFrame) -> SizeBounds:
        """Compute the bounds of ``vectors`` in one pass."""
        key_stats = vectors.groupBy("key").agg(
            F.expr("count(*) AS degree"), F.expr("max(size) AS size")
        )
        return cls(
            *(
                value or 0
                for value in key_stats.selectExpr(
                    "sum(degree)", "max(size)", "max(degree)"
                ).collect()[0]
            )
        )

    def __or__(self, other: SizeBounds) -> SizeBounds:
        """Return the field-wise maximum, which bounds either set."""
        return SizeBounds(*map(max, astuple(self), astuple(other)))


@dataclass(frozen=True)
class SearchInputs:
    """Query vectors, the index to search, and size bounds (``extent``) that hold for each of them."""

    queries: DataFrame
    index: DataFrame
    extent: SizeBounds
    n_scopes: int = 1

    @classmethod
    def within(
        cls, vectors: DataFrame, bounds: SizeBounds | None = None
    ) -> SearchInputs:
        """Build the inputs for a similarity self-join of ``vectors``."""
        return cls(vectors, vectors, bounds or SizeBounds.of(vectors))

    @property
    def block_limit(self) -> int:
        """The maximum query size that fits in one block."""
        return BLOCK_ENTRIES.of(self.index.sparkSession)

    @property
    def is_crowded(self) -> bool:
        """Whether there may be a hot key, with too many entries for an all-pairs comparison."""
        return self.extent.largest_key > HOT_GROUP_SIZE.of(self.index.sparkSession)

    @property
    def has_long_queries(self) -> bool:
        """Whether any query may exceed the block limit."""
        return self.extent.longest_vector > self.block_limit

    def short_queries(self) -> DataFrame:
        """Return the queries that fit in one block. :meth:`long_overlaps` handles the others."""
        return (
            self.queries.filter(f"size <= {self.block_limit}")
            if self.has_long_queries
            else self.queries
        )

    def n_products(self) -> float:
        """Count the products in a full scan, which pairs every query entry with every index entry of the same key."""
        query_counts, index_counts = (
            df.groupBy("key").count() for df in (self.queries, self.index)
        )
        total = query_counts.join(
            index_counts.toDF("key", "n_listed"), "key"
        ).selectExpr("sum(double(count) * n_listed)")
        return total.first()[0] or 0.0

    def long_overlaps(self, ascending_only: bool = False) -> DataFrame:
        """Compute overlaps for queries over the block limit by splitting them into chunks and summing the results."""
        chunk_id = F.expr(
            f"xxhash64(id, pmod(hash(key), ceil(size / {self.block_limit})))"
        )
        queries = self.queries.filter(f"size > {self.block_limit}").withColumns(
            {"owner": F.col("id"), "id": chunk_id}
        )
        tiles = partition_into_tiles(
            materialize(queries, "long_queries"),
            self.index,
            n_scopes=self.n_scopes,
            fold=Combiner(),
        )
        partials = tiles.apply(
            partial(matches.overlaps, ascending_only=False), OVERLAP_SCHEMA
        )
        partials = partials.filter("id < other_id") if ascending_only else partials
        pairs = partials.groupBy("scope", "id", "other_id", "size", "other_size")
        return pairs.agg(F.expr("sum(n_common) AS n_common"), F.expr("sum(dot) AS dot"))


# An exact fallback search for queries that pruning cannot resolve. Returns None to defer to a full scan.
AlternativeSearch = Callable[[SearchInputs], DataFrame | None]


def overlap_similarity(measure: str) -> Column:
    """Return the similarity expression for a row of :func:`compute_overlaps`."""
    return (
        clip("dot", -1.0, 1.0)
        if measure == "cosine"
        else jaccard_index("n_common", "size", "other_size")
    )


def compute_overlaps(inputs: SearchInputs) -> DataFrame:
    """Compute ``n_common``, ``dot`` and both sizes for every pair of vectors ``id < other_id`` that share a key."""
    n_entries = inputs.extent.n_entries
    tiles = partition_into_tiles(
        inputs.short_queries(), inputs.index, at_most=n_entries, fold=Combiner()
    )
    pairs = tiles.apply(partial(matches.overlaps, ascending_only=True), OVERLAP_SCHEMA)
    if inputs.has_long_queries:
        pairs = pairs.unionByName(inputs.long_overlaps(ascending_only=True))
    return pairs.drop("scope")


def compute_pair_overlaps(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``n_common`` and ``dot`` for the distinct ``pairs`` with ``id != other_id`` whose vectors share a key.

    The cost of a pair is proportional to the size of its ``other_id`` vector, so that should be the shorter one.
    """
    assigned_pairs = _assign_matrix_rows(pairs.filter("id != other_id"))
    queries = assigned_pairs.selectExpr(
        "row AS id", "id AS owner", "explode(array(id, other_id)) AS key"
    ).distinct()
    queries = materialize_if_large(queries, "pairs")
    index = lookup(vectors, queries.selectExpr("key AS id").distinct(), "id", "semi")
    index = materialize_if_large(
        index.selectExpr("key AS id", "id AS key", "weight"), "needed"
    )
    tiles = partition_into_tiles(
        queries, index, fold=EntrySumCombiner("id", "other_id")
    )
    partials = tiles.apply(matches.pair_overlaps, PAIR_OVERLAP_SCHEMA).filter(
        "n_common > 0 AND id != other_id"
    )
    if tiles.max_shards == 1:
        return partials
    return partials.groupBy("id", "other_id").agg(
        F.expr("sum(n_common) AS n_common"), F.expr("sum(dot) AS dot")
    )


def _assign_matrix_rows(pairs: DataFrame) -> DataFrame:
    """Add each pair's matrix ``row``: its ``id``, salted if that id has more pairs than fit in one block."""
    if fits_broadcast(pairs):
        return pairs.withColumn("row", F.col("id"))
    n_rows = F.expr(
        f"int(ceil(count(*) / {BLOCK_ENTRIES.of(pairs.sparkSession)})) AS n_rows"
    )
    skewed_ids = materialize(
        pairs.groupBy("id").agg(n_rows).filter("n_rows > 1"), "busy"
    )
    row_id = F.expr(
        "if(n_rows IS NULL, id, xxhash64(id, pmod(hash(other_id), n_rows)))"
    )
    return lookup(pairs, skewed_ids, "id").withColumn("row", row_id)


def nearest(
    inputs: SearchInputs,
    k: int,
    rule: SimilarityRule,
    fallback: AlternativeSearch = lambda _: None,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in the index, excluding the query itself.

    Returns ``id`` with the parallel arrays ``other_ids`` and ``scores``, plus ``n_commons`` if the rule
    counts common keys, sorted best first with ties broken by ascending id. Queries with no match are omitted.
    The result is materialized, so executor loss doesn't recompute the search and joins get accurate size statistics.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, index = (
        select_contributing_entries(df, rule) for df in (inputs.queries, inputs.index)
    )
    return materialize(
        _NearestSearch(
            replace(inputs, queries=queries, index=index), k, rule, fallback
        ).run(),
        "nearest",
    )


def find_nearest_for_long_queries(
    inputs: SearchInputs, k: int, rule: SimilarityRule
) -> DataFrame:
    """Return the results of :func:`nearest` for only the queries that exceed the block limit."""
    queries, index = (
        select_contributing_entries(df, rule) for df in (inputs.queries, inputs.index)
    )
    search = _NearestSearch(
        replace(inputs, queries=queries, index=index), k, rule, lambda _: None
    )
    return materialize(search.rank_long_queries(), "nearest")


def select_contributing_entries(vectors: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the entries that can affect similarity under ``rule``, with their effective weights."""
    if rule.measure == "jaccard":
        return vectors.withColumn("weight", F.lit(1.0))
    return vectors.filter("weight != 0") if rule.min_common == 1 else vectors


@dataclass(frozen=True)
class _NearestSearch:
    """A single run of :func:`nearest`: a full scan, with special handling for hot keys and very long queries."""

    comparison: SearchInputs
    k: int
    rule: SimilarityRule
    detour: AlternativeSearch

    def run(self) -> DataFrame:
        """Compute the neighbour lists of all queries."""
        queries = self.comparison.short_queries()
        index = self.comparison.index
        hot_keys = None
        if self.comparison.is_crowded:
            index = cap_duplicates(index, self.k)
            hot_keys = (
                find_hot_keys(index)
                if self.k + FIRST_DEPTH < self.comparison.extent.largest_key
                else None
            )
        neighbours = (
            self._scan(queries, index)
            if hot_keys is None
            else self._deepen(queries, index, hot_keys)
        )
        return (
            neighbours.unionByName(self.rank_long_queries())
            if self.comparison.has_long_queries
            else neighbours
        )

    def _scan(
        self, queries: DataFrame, index: DataFrame, roster: DataFrame | None = None
    ) -> DataFrame:
        """Compare each query with every indexed vector that shares one of its keys."""
        unused_col = "size" if self.rule.measure == "cosine" else "weight"
        n_scopes = self.comparison.n_scopes
        n_entries = self.comparison.extent.n_entries
        combiner = TopKCombiner(self.k, exact=self.rule.measure == "jaccard")
        tiles = partition_into_tiles(
            queries.drop(unused_col),
            index.drop(unused_col),
            roster=roster,
            at_most=n_entries,
            n_scopes=n_scopes,
            fold=combiner,
        )
        schema = LIST_SCHEMA + (
            ", n_commons ARRAY<BIGINT>" if self.rule.min_common > 1 else ""
        )
        neighbours = tiles.apply(
            partial(matches.nearest, k=self.k, **vars(self.rule)), schema
        )
        if tiles.max_shards == n_scopes == 1:
            return neighbours
        if tiles.max_shards * n_scopes <= MERGE_FAN_IN:
            # Each query has few partial lists, so shuffle them before unpacking. All merge steps reuse this partitioning.
            neighbours = neighbours.repartition("id")
        return self._merge(unpack_lists(neighbours), tiles.max_shards)

    def _deepen(
        self, queries: DataFrame, index: DataFrame, hot_keys: DataFrame
    ) -> DataFrame:
        """Scan hot-key posting lists by iterative deepening until each query's top k is provably final.

        Past the depth where carrying weights costs more than it saves, remaining queries use the fallback or a full scan.
        """
        hot_key_index = RankedHotKeyIndex(index, hot_keys, self.rule)
        depth = self.k + FIRST_DEPTH
        break_even = self.comparison.extent.largest_key / hot_key_index.mean_length()
        resolved = []
        while depth < break_even:
            neighbours = materialize(
                self._scan(
                    queries, hot_key_index.read_to(depth), hot_key_index.roster(queries)
                ),
                "lists",
            )
            unresolved = materialize(
                hot_key_index.unsettled(queries, neighbours, depth, self.k), "unsettled"
            )
            if unresolved.isEmpty():
                return union_all([*resolved, neighbours])
            resolved.append(neighbours.join(unresolved, "id", "anti"))
            queries = materialize(lookup(queries, unresolved, "id", "semi"), "queries")
            depth *= DEEPENING
        neighbours = self.detour(replace(self.comparison, queries=queries, index=index))
        return union_all(
            [
                *resolved,
                self._scan(queries, index) if neighbours is None else neighbours,
            ]
        )

    def rank_long_queries(self) -> DataFrame:
        scored = self.comparison.long_overlaps().withColumn(
            "score", overlap_similarity(self.rule.measure)
        )
        sim = self.rule.compared("score")
        candidates = scored.filter(sim > 0 if self.rule.positive_only else sim != 0)
        n_tiles = self.comparison.extent.n_entries // SHARD_ENTRIES.of(
            scored.sparkSession
        )
        return self._merge(
            candidates.filter(f"id != other_id AND n_common >= {self.rule.min_common}"),
            n_tiles,
        )

    def _merge(self, candidates: DataFrame, n_sources: int) -> DataFrame:
        metric_cols = ["score", "n_common"] if self.rule.min_common > 1 else ["score"]
        if self.comparison.n_scopes > 1:
            candidates = candidates.groupBy("id", "other_id").agg(
                *(F.max(name).alias(name) for name in metric_cols)
            )
        top_k = keep_top_n(
            candidates.select("id", "other_id", *metric_cols),
            self.k,
            n_sources,
            self.rule.compared,
        )
        return pack_lists(top_k)
