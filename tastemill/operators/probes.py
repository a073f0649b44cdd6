"""Nearest-neighbour searches that probe only a subset of user segments.

Each segment stores per-movie aggregates of its members' weights. One pass over a user's ratings then gives, for each
segment, the cost of probing it, its estimated gain and an upper bound on similarity. Approximate search probes the
segments with the highest gain relative to cost. Exact search prunes only those whose bound is below the user's top k.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import EPSILON, rank_key
from tastemill.kernels import matches
from tastemill.kernels.sweep import Combiner
from tastemill.operators.joins import lookup
from tastemill.operators.rules import COSINE, SimilarityRule
from tastemill.operators.search import SearchInputs, nearest
from tastemill.operators.tiles import (
    partition_into_tiles,
    keep_top_n,
    pack_lists,
    unpack_lists,
)
from tastemill.sources.scratch import materialize

# Number of users sampled to calibrate the probe threshold, and the safety margin on recall in standard errors.
SAMPLE_USERS = 2_000
SAFETY_FACTOR = 3


class SegmentedSearch:
    """Cosine search over an index partitioned by ``segments`` (``user_id, bin_id`` rows with zero-based bins)."""

    def __init__(self, inputs: SearchInputs, segments: DataFrame):
        members = segments.selectExpr("user_id AS id", "int(bin_id) AS scope")
        self._comparison = inputs
        self._n_segments = 1 + (members.agg(F.max("scope")).first()[0] or 0)
        self._queries = inputs.queries.filter("weight != 0")
        self._index = materialize(
            lookup(inputs.index.filter("weight != 0"), members, "id", "inner"),
            "segmented",
        )
        segment_stats = self._index.groupBy("scope", "key").agg(
            F.expr("count(*) AS n_raters"),
            F.expr("greatest(max(weight), 0) AS high"),
            F.expr("least(min(weight), 0) AS low"),
            F.expr("sum(pow(greatest(weight, 0), 2)) AS liking"),
            F.expr("sum(pow(least(weight, 0), 2)) AS disliking"),
        )
        self._tastes = materialize(segment_stats, "tastes")

    def approximate(
        self, k: int, recall: float, sample_users: int = SAMPLE_USERS
    ) -> DataFrame:
        """Return neighbour lists in the ``search.nearest`` format, with roughly the target ``recall`` or better.

        Each user probes their highest-``worth`` segment and any other that meets a threshold. The threshold is the
        highest that achieves the target recall on the exact lists of up to ``sample_users`` users, sampled by hash.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must lie above 0 and up to 1, not {recall}")
        candidates = self.prospects()
        sample = materialize(
            candidates.filter("is_best")
            .orderBy(F.xxhash64("id"), "id")
            .limit(sample_users),
            "sample",
        )
        sample_inputs = replace(
            self._comparison,
            queries=lookup(self._queries, sample.select("id"), "id", "semi"),
        )
        members = self._index.selectExpr("id AS other_id", "scope").distinct()
        ground_truth = (
            unpack_lists(nearest(sample_inputs, k, COSINE))
            .join(members, "other_id")
            .join(candidates, ["id", "scope"])
        )
        miss_rate = max(
            1
            - recall
            - SAFETY_FACTOR * math.sqrt(recall * (1 - recall) / sample_users),
            0.0,
        )
        threshold = (
            ground_truth.selectExpr(
                f"percentile_disc({miss_rate}D) WITHIN GROUP (ORDER BY worth)"
            ).first()[0]
            or 0.0
        )
        return self._visit(
            candidates.filter(F.col("is_best") | (F.col("worth") >= threshold)),
            k,
            COSINE,
        )

    def exact(self, k: int, rule: SimilarityRule = COSINE) -> DataFrame:
        """Return the same lists as ``search.nearest``, pruning by the k-th score in each user's best segment."""
        best_segments = materialize(
            self.prospects().filter("is_best").select("id", "scope"), "best_segments"
        )
        initial_lists = self._visit(best_segments, k, rule)
        cutoffs = initial_lists.select(
            "id", rank_key(F.get("scores", k - 1)).alias("last_key")
        )
        remaining = (
            self.bounds()
            .join(best_segments, ["id", "scope"], "anti")
            .join(cutoffs, "id", "left")
        )
        extra_lists = self._visit(
            remaining.filter(
                F.isnull("last_key") | (rank_key("bound") >= F.col("last_key"))
            ),
            k,
            rule,
        )
        return pack_lists(
            keep_top_n(unpack_lists(initial_lists.union(extra_lists)).drop("place"), k)
        )

    def prospects(self) -> DataFrame:
        """Return probe cost (``n_products``), priority (``worth``) and ``is_best`` per query and segment sharing a key.

        The estimated gain (``promise``) is the sum of the squared positive dot-product terms in the segment. Close
        neighbours agree on many terms at once, so the priority is the square of the segment's share of the gain,
        divided by its share of the cost.
        """
        sums = self._costs_and_promises()
        user_window = Window.partitionBy("id")
        gain_share, cost_share = (
            F.try_divide(name, F.sum(name).over(user_window))
            for name in ("promise", "n_products")
        )
        scored = sums.withColumn(
            "worth",
            F.round(F.coalesce(gain_share * gain_share / cost_share, F.lit(0.0)), 9),
        )
        is_best = (
            F.row_number().over(user_window.orderBy(F.desc("worth"), "scope")) == 1
        )
        return materialize(
            scored.withColumn("is_best", is_best).drop("promise"), "prospects"
        )

    def bounds(self) -> DataFrame:
        """Return an upper ``bound`` on the similarity to any member, per query and segment sharing a key.

        A segment's keys are split into core keys, which it rates more often than other segments, and non-core keys. On
        each subset, the dot product is bounded both by the query norm times the maximum member norm (Cauchy-Schwarz)
        and by the sum of the per-key maximum terms.
        """
        sizes = materialize(
            self._tastes.groupBy("scope").agg(F.sum("n_raters").alias("n_entries")),
            "segment_sizes",
        )
        expected_share = F.col("n_entries") / sizes.select(F.sum("n_entries")).scalar()
        is_core = F.col("n_raters") >= expected_share * F.sum("n_raters").over(
            Window.partitionBy("key")
        )
        segment_stats = materialize(
            lookup(self._tastes, sizes, "scope").withColumn("is_core", is_core), "cores"
        )

        group_keys = ["scope", "is_core"]
        norm = F.expr("sqrt(sum(weight * weight)) AS length")
        member_norms = (
            lookup(
                self._index, segment_stats.select(*group_keys, "key"), ["scope", "key"]
            )
            .groupBy("id", *group_keys)
            .agg(norm)
        )
        max_norms = materialize(
            member_norms.groupBy(*group_keys).agg(F.max("length").alias("longest")),
            "longest",
        )
        max_term_sum = F.expr(
            "sum(greatest(weight * high, weight * low)) AS greatest_terms"
        )
        query_stats = (
            lookup(self._queries, segment_stats, "key", "inner")
            .groupBy("id", *group_keys)
            .agg(norm, max_term_sum)
        )
        bound = F.expr(
            f"sum(least(length * longest, greatest_terms)) + {EPSILON} AS bound"
        )
        return (
            lookup(materialize(query_stats, "parts"), max_norms, group_keys)
            .groupBy("id", "scope")
            .agg(bound)
        )

    def _costs_and_promises(self) -> DataFrame:
        """Aggregate the probe costs and estimated gains for :meth:`prospects`.

        Only long queries use a join, because it shuffles one row per rating and segment.
        """
        inputs = replace(self._comparison, queries=self._queries)
        segment_stats = self._tastes.selectExpr(
            "scope AS id", "key", "n_raters", "liking", "disliking"
        )
        queries = inputs.short_queries().select("id", "key", "weight")
        max_entries = inputs.extent.n_entries
        tiles = partition_into_tiles(
            queries, segment_stats, at_most=max_entries, shard_by="id", fold=Combiner()
        )
        sums = tiles.apply(
            matches.prospects, "id BIGINT, scope INT, n_products BIGINT, promise DOUBLE"
        )
        if not inputs.has_long_queries:
            return sums
        long_queries = self._queries.filter(f"size > {inputs.block_limit}")
        long_query_sums = (
            lookup(long_queries, self._tastes, "key", "inner")
            .groupBy("id", "scope")
            .agg(
                F.expr("sum(n_raters) AS n_products"),
                F.expr(
                    "sum(weight * weight * if(weight > 0, liking, disliking)) AS promise"
                ),
            )
        )
        return sums.unionByName(long_query_sums)

    def _visit(self, probes: DataFrame, k: int, rule: SimilarityRule) -> DataFrame:
        """Find each query's top ``k`` neighbours within the segments listed for it in ``probes``."""
        queries = lookup(
            self._queries,
            materialize(probes.select("id", "scope"), "visits"),
            "id",
            "inner",
        )
        size_bounds = replace(
            self._comparison.extent,
            n_entries=self._comparison.extent.n_entries * self._n_segments,
        )
        return nearest(
            SearchInputs(
                materialize(queries, "visitors"),
                self._index,
                size_bounds,
                self._n_segments,
            ),
            k,
            rule,
        )
