"""Exact pruning for hot keys: keys shared by a large fraction of all vectors, such as a blockbuster movie.

Comparing all raters of such a movie pairwise would take quadratic time. Instead, its posting list is
ranked by the movie's weight in each rater's vector, and a query's candidates are only the top entries,
plus those found through other movies. This gives an upper bound on the similarity of any unseen vector.
Top-k results that beat the bound are final, and the remaining queries scan deeper (the threshold algorithm
of Fagin, Lotem and Naor). Similarities are always exact, because each entry inlines its vector's hot-key
weights in a single sparse list, however many keys are hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import EPSILON
from tastemill.operators.joins import lookup
from tastemill.operators.ranking import add_row_numbers, top_n_per_group
from tastemill.operators.rules import SimilarityRule
from tastemill.session import BLOCK_ENTRIES, HOT_GROUP_SIZE
from tastemill.sources.scratch import materialize

# Duplicates of a vector are worth removing once their count exceeds this fraction of the hot-key threshold.
DUPLICATE_FRACTION = 0.1

FINGERPRINT_COLUMNS = ["print_a", "print_b"]


def fingerprint_vectors(vectors: DataFrame, *content_exprs: str) -> DataFrame:
    """Return a 128-bit hash per ``id`` in ``FINGERPRINT_COLUMNS``. Vectors with equal content get equal hashes."""
    hash_args = ", ".join(content_exprs)
    return vectors.groupBy(*_scope(vectors), "id").agg(
        F.expr(f"bit_xor(xxhash64(1, {hash_args})) AS print_a"),
        F.expr(f"bit_xor(xxhash64(2, {hash_args})) AS print_b"),
    )


def find_frequent_duplicates(
    vectors: DataFrame, *content_exprs: str
) -> DataFrame | None:
    """Return the fingerprints of vectors with enough duplicates to cause skew, or None if there are none."""
    group_keys = [*_scope(vectors), *FINGERPRINT_COLUMNS]
    fingerprints = materialize(fingerprint_vectors(vectors, *content_exprs), "prints")
    duplicate_threshold = DUPLICATE_FRACTION * HOT_GROUP_SIZE.of(vectors.sparkSession)
    frequent = (
        fingerprints.groupBy(*group_keys)
        .count()
        .filter(f"count > {duplicate_threshold}")
        .select(*group_keys)
    )
    return (
        None
        if frequent.isEmpty()
        else lookup(fingerprints, frequent, group_keys, "semi")
    )


def cap_duplicates(index: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids of each frequent duplicate. Lower ids win ties, so no other can reach a top k."""
    duplicates = find_frequent_duplicates(
        index, "key", f"bigint(weight * {1 / EPSILON}D)"
    )
    if duplicates is None:
        return index
    scope = _scope(index)
    lowest_ids = top_n_per_group(
        duplicates, [*scope, *FINGERPRINT_COLUMNS], ["id"], k + 1, "copy"
    )
    excess_ids = materialize(
        duplicates.join(lowest_ids, [*scope, "id"], "anti").select(*scope, "id"),
        "surplus",
    )
    return materialize(lookup(index, excess_ids, [*scope, "id"], "anti"), "thinned")


def find_hot_keys(index: DataFrame) -> DataFrame | None:
    """Return each ``key`` with more than ``HOT_GROUP_SIZE`` entries and its ``degree``, or None if there are none."""
    degrees = index.groupBy("key").agg(F.expr("count(*) AS degree"))
    hot_keys = materialize(
        degrees.filter(f"degree > {HOT_GROUP_SIZE.of(index.sparkSession)}"), "crowded"
    )
    return None if hot_keys.isEmpty() else hot_keys


def _scope(vectors: DataFrame) -> list[str]:
    return ["scope"] if "scope" in vectors.columns else []


class InlinedHotKeyIndex:
    """An index that inlines each vector's weights for ``hot_keys``, so that dot products need no join on those keys.

    ``entries`` flags the inlined entries with ``is_carried``. A vector that would exceed the block size with that list
    attached to every entry (a guest account, for example) is not inlined and is matched on all of its keys instead.
    """

    def __init__(self, index: DataFrame, hot_keys: DataFrame):
        self._keys = hot_keys.select("key")
        self._vector = [*_scope(index), "id"]
        block_size = BLOCK_ENTRIES.of(index.sparkSession)
        hot_weights = self.roster(index.filter(f"size <= {block_size}"))
        self._lists = hot_weights.filter(f"size * size(carried) <= {block_size}").drop(
            "size"
        )
        with_hot_flag = lookup(
            index, self._keys.withColumn("is_crowded", F.lit(True)), "key"
        )
        inlined_vectors = self._lists.selectExpr(*self._vector, "true AS carries")
        flagged = lookup(
            with_hot_flag, inlined_vectors, self._vector, skewed_like=index
        )
        is_inlined = "coalesce(is_crowded AND carries, false) AS is_carried"
        self.entries = materialize(
            flagged.selectExpr(*index.columns, is_inlined), "marked"
        )

    def on_crowded_keys(self, vectors: DataFrame) -> DataFrame:
        """Filter ``vectors`` to the entries with a hot key."""
        return lookup(vectors, self._keys, "key", "semi")

    def roster(self, vectors: DataFrame) -> DataFrame:
        """Collect each vector's hot ``key, weight`` pairs into ``carried``, sorted by key. Vectors must fit a block."""
        hot_weights = F.expr(
            "sort_array(collect_list(struct(bigint(key) AS key, weight))) AS carried"
        )
        return materialize(
            self.on_crowded_keys(vectors)
            .groupBy(*self._vector, "size")
            .agg(hot_weights),
            "carried",
        )

    def mean_length(self) -> float:
        """Return the average number of hot-key weights per inlined vector."""
        return self._lists.selectExpr("avg(size(carried))").first()[0] or 1.0

    def loaded(self, entries: DataFrame) -> DataFrame:
        """Build a right-hand matrix from a subset of :attr:`entries`. Inlined entries add candidates but no terms."""
        return lookup(entries, self._lists, self._vector).selectExpr(
            "* EXCEPT (weight, is_carried, carried)",
            "if(is_carried, 0D, weight) AS weight",
            "double(NOT is_carried) AS counts",
            "coalesce(carried, array()) AS carried",
        )


class RankedHotKeyIndex(InlinedHotKeyIndex):
    """An index whose hot-key posting lists, one per weight sign, are ranked by strength and readable to any depth."""

    def __init__(self, index: DataFrame, hot_keys: DataFrame, rule: SimilarityRule):
        super().__init__(index, hot_keys)
        self._rule = rule
        self._scope = _scope(index)
        self._sides = [*self._scope, "key", "side"]
        strength = "abs(weight)" if rule.measure == "cosine" else "-size"
        postings = self.entries.filter("is_carried").selectExpr(
            "*", "int(sign(weight)) AS side", f"{strength} AS strength"
        )
        self._ranked = add_row_numbers(
            postings, [F.round("strength", 12).desc(), "id"], "depth", by=self._sides
        )

    def read_to(self, depth: int) -> DataFrame:
        """Return the index with each hot-key posting list truncated to ``depth`` entries."""
        top_postings = self._ranked.filter(f"depth < {depth}").select(
            *self.entries.columns
        )
        return self.loaded(
            materialize(
                self.entries.filter("NOT is_carried").union(top_postings), "heads"
            )
        )

    def unsettled(
        self, queries: DataFrame, top_k_lists: DataFrame, depth: int, k: int
    ) -> DataFrame:
        """Return the ``id`` of each query whose top ``k`` could still include a vector beyond ``depth``."""
        kth_results = top_k_lists.filter(f"size(scores) = {k}").selectExpr(
            "id", f"scores[{k - 1}] AS last_score", f"other_ids[{k - 1}] AS last_id"
        )
        bound, lower_id_bound, kth_score = map(
            self._rule.compared, ("bound", "early_bound", "last_score")
        )
        wins_tie = (
            (bound == kth_score)
            & (lower_id_bound < kth_score)
            & F.expr("last_id < cut_id")
        )
        is_final = (
            (bound < kth_score)
            | wins_tie
            | F.expr(f"n_crowded < {self._rule.min_common}")
        )
        if self._rule.positive_only:
            is_final |= bound == 0
        query_bounds = self._bounds(queries, depth).join(kth_results, "id", "left")
        return (
            query_bounds.filter(~F.coalesce(is_final, F.lit(False)))
            .select("id")
            .distinct()
        )

    def _ceilings(self, depth: int) -> DataFrame:
        """Return each posting list's first unread id and its maximum unread strength, overall and for lower ids."""
        cutoffs = self._ranked.filter(f"depth = {depth}").selectExpr(
            *self._sides, "id AS cut_id"
        )
        unread = lookup(
            self._ranked.filter(f"depth >= {depth}"),
            materialize(cutoffs, "cuts"),
            self._sides,
            "inner",
        )
        upper_bounds = unread.groupBy(*self._sides, "cut_id").agg(
            F.expr("max(strength) AS ceiling"),
            F.expr("max(strength) FILTER (WHERE id < cut_id) AS early_ceiling"),
        )
        return materialize(upper_bounds, "ceilings")

    def _bounds(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return each query's upper bound on the score of an unseen vector, overall and for ids below ``cut_id``."""

        def contribution_expr(strength_col: str) -> str:
            if self._rule.measure == "cosine":
                return f"if(sign(weight) = side, abs(weight) * {strength_col}, NULL)"
            return f"if({strength_col} IS NULL, NULL, 1 / (size + greatest(-{strength_col} - n_crowded, 0)))"

        n_hot_keys = F.count("*").over(Window.partitionBy(*self._vector))
        hot_entries = self.on_crowded_keys(queries).withColumn("n_crowded", n_hot_keys)
        entry_bounds = lookup(
            hot_entries,
            self._ceilings(depth),
            [*self._scope, "key"],
            "inner",
            skewed_like=queries,
        )
        return entry_bounds.groupBy(*self._scope, "id", "n_crowded").agg(
            F.expr(f"coalesce(sum({contribution_expr('ceiling')}), 0) AS bound"),
            F.expr(
                f"coalesce(sum({contribution_expr('early_ceiling')}), 0) AS early_bound"
            ),
            F.expr(
                f"min(cut_id) FILTER (WHERE {contribution_expr('ceiling')} > 0) AS cut_id"
            ),
        )
