"""Rating prediction from a user's nearest neighbours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import snap_to_zero, has_ids, null_to_zero, safe_divide
from tastemill.kernels.sweep import Combiner
from tastemill.kernels.votes import neighbor_votes
from tastemill.operators.bins import Binning
from tastemill.operators.joins import (
    fits_broadcast,
    large_groups,
    lookup,
    lookup_expanded,
    split_by_key_match,
    repartition_if_small,
)
from tastemill.operators.neighbors import (
    DEFAULT_K,
    find_neighbors,
    explode_neighbor_lists,
    filter_positive_neighbors,
)
from tastemill.operators.polling import LazyNeighborSearch
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.operators.rules import COSINE, SimilarityRule
from tastemill.operators.tiles import partition_into_tiles
from tastemill.session import SHARD_ENTRIES, run_concurrently
from tastemill.sources.scratch import materialize

# Votes are computed by joining each neighbour to its ratings if k <= SHORT_LIST_THRESHOLD and the job is small, or if a
# movie has more than RATERS_PER_NEIGHBOR * max(k, SHORT_LIST_THRESHOLD) raters. Otherwise it is cheaper to intersect
# the neighbour list with the movie's raters.
SHORT_LIST_THRESHOLD = 32
RATERS_PER_NEIGHBOR = 16

VOTE_SCHEMA = "user_id BIGINT, item_id BIGINT, other_id BIGINT, neighbor_rank INT, sim DOUBLE, rating DOUBLE, dev DOUBLE"


@dataclass(frozen=True)
class KnnModel:
    """User-based k-NN model holding profiles and either precomputed neighbour lists or a lazy search.

    A search for very many long lists is deferred until :attr:`lists` is accessed. Scoring doesn't access it and instead
    searches for the users in each batch. To score many batches, build a model from the computed lists.
    """

    profiles: Profiles
    neighbors: DataFrame | LazyNeighborSearch
    k: int

    @classmethod
    def fit(
        cls,
        profiles: Profiles,
        k: int = DEFAULT_K,
        rule: SimilarityRule = COSINE,
        *,
        users: DataFrame | None = None,
        binning: Binning | None = None,
    ) -> KnnModel:
        """Find the neighbours of all users, or only of ``users`` if the model will serve just that subset."""
        search = LazyNeighborSearch(profiles, k, rule, users)
        if binning is None and k > SHORT_LIST_THRESHOLD and search.is_worth_deferring:
            return cls(profiles, search, k)
        return cls(
            profiles, find_neighbors(profiles, k, rule, users=users, binning=binning), k
        )

    @cached_property
    def lists(self) -> DataFrame:
        """The table of all neighbour lists."""
        return self.neighbors.lists() if self._is_pending else self.neighbors

    def list_of(self, user_id: int) -> DataFrame:
        """Return one user's row of :attr:`lists`. A deferred search runs for that user only."""
        if self._is_pending:
            return self.neighbors.lists(
                self.profiles.users.filter(f"user_id = {user_id}").limit(1)
            )
        return self.lists.filter(f"user_id = {user_id}")

    def positive_only(self) -> KnnModel:
        """Return a copy of the model that keeps only neighbours with positive similarity."""
        if self._is_pending:
            rule = replace(self.neighbors.rule, positive_only=True)
            return replace(self, neighbors=replace(self.neighbors, rule=rule))
        return replace(self, neighbors=filter_positive_neighbors(self.lists))

    @property
    def _is_pending(self) -> bool:
        return isinstance(self.neighbors, LazyNeighborSearch)

    def votes(self, pairs: DataFrame) -> DataFrame:
        """For each distinct pair, return one row per neighbour of the user who rated the movie.

        Each row has ``other_id``, ``neighbor_rank``, ``sim`` and the neighbour's ``rating`` and ``dev``.
        """
        query_pairs = _deduplicate_pairs(pairs)
        ratings = self.profiles.entries.selectExpr(
            "user_id AS other_id", "item_id", "rating", "dev"
        )
        if self.k <= SHORT_LIST_THRESHOLD and self._is_small(pairs):
            return self._ask_neighbors(query_pairs, ratings)
        max_raters = RATERS_PER_NEIGHBOR * max(self.k, SHORT_LIST_THRESHOLD)
        if self.profiles.extent.largest_key <= max_raters:
            return self._match_raters(query_pairs, ratings)
        popular_items = large_groups(ratings, "item_id", max_raters)
        popular_pairs, niche_pairs = split_by_key_match(
            query_pairs, popular_items, "item_id"
        )
        popular_ratings, niche_ratings = split_by_key_match(
            ratings, popular_items, "item_id"
        )
        return self._match_raters(niche_pairs, niche_ratings).unionByName(
            self._ask_neighbors(popular_pairs, popular_ratings)
        )

    def _is_small(self, pairs: DataFrame) -> bool:
        """Return whether ``pairs`` is small enough to broadcast or the ratings fit in one shard."""
        return fits_broadcast(
            pairs
        ) or self.profiles.extent.n_entries <= SHARD_ENTRIES.of(pairs.sparkSession)

    def _ask_neighbors(self, query_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Join each neighbour to its rating. Explodes to ``k`` rows per pair, however many raters the movie has."""
        neighbor_rows = explode_neighbor_lists(
            lookup(query_pairs, self.lists, "user_id", "inner")
        )
        return lookup_expanded(neighbor_rows, ratings, ["other_id", "item_id"])

    def _match_raters(self, query_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Intersect the user's neighbour list with the movie's few raters, producing rows only for actual votes."""
        n_pairs, lists = query_pairs.count(), self.lists
        if n_pairs < self.profiles.n_users:
            lists = lists.join(
                query_pairs.select("user_id").distinct(), "user_id", "semi"
            )
        # Votes aren't aggregated per user and rater, so we can shard by movie, which splits up the longest history.
        tiles = partition_into_tiles(
            query_pairs.selectExpr("user_id AS id", "item_id AS key"),
            ratings.selectExpr("other_id AS id", "item_id AS key", "rating", "dev"),
            roster=lists.withColumnRenamed("user_id", "id"),
            roster_entries=min(n_pairs, self.profiles.n_users) * self.k,
            at_most=max(n_pairs, self.profiles.extent.n_entries),
            shard_by="xxhash64(key)",
            fold=Combiner(),
        )
        return tiles.apply(neighbor_votes, VOTE_SCHEMA)

    def _tallies(
        self, pairs: DataFrame, agg_exprs: Mapping[str, str], sizes: Sequence[int] = ()
    ) -> DataFrame:
        """Aggregate :meth:`votes` per distinct pair with a vote. Names must match ``LazyNeighborSearch.tallies``."""

        def aggregate_votes(votes: DataFrame) -> DataFrame:
            return votes.groupBy(*PAIR_KEYS).agg(
                *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
            )

        if not self._is_pending:
            return aggregate_votes(self.votes(pairs))
        query_pairs = materialize(_deduplicate_pairs(pairs), "asked")
        vote_totals, votes = run_concurrently(
            pairs.sparkSession,
            lambda: materialize(
                self.neighbors.tallies(query_pairs, sizes).select(
                    *PAIR_KEYS, *agg_exprs
                ),
                "tallies",
            ),
            lambda: self.neighbors.prolific_votes(query_pairs),
        )
        return (
            vote_totals
            if votes is None
            else vote_totals.unionByName(materialize(aggregate_votes(votes), "tallies"))
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_neighbors`` (the vote count), ``total_weight``, ``weighted_dev`` and ``prediction`` to ``pairs``."""
        agg_exprs = {
            "n_neighbors": "count(*)",
            "total_weight": "sum(abs(sim))",
            "pull": "sum(sim * dev)",
        }
        vote_totals = self._tallies(pairs, agg_exprs)
        joined = lookup(
            self.profiles.with_user_avg(pairs),
            vote_totals,
            PAIR_KEYS,
            skewed_like=pairs,
        )
        return joined.withColumn(
            "weighted_dev", snap_to_zero(safe_divide("pull", "total_weight"))
        ).select(
            *pairs.columns,
            null_to_zero("n_neighbors").alias("n_neighbors"),
            null_to_zero("total_weight").alias("total_weight"),
            "weighted_dev",
            self.profiles.prediction("weighted_dev").alias("prediction"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to ``pairs``: the user's mean, adjusted by the neighbours' weighted deviation."""
        return self.score(pairs).select(*pairs.columns, "prediction")

    def predict_by_size(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Add ``prediction_<k>`` for each size and ``nearest_voter``, the rank of the closest voting neighbour.

        A shorter list is a prefix of a longer one, so one search and one pass over the votes cover all sizes.
        """
        if not all(1 <= size <= self.k for size in sizes):
            raise ValueError(
                f"sizes must lie from 1 to the model's {self.k} neighbours: {sizes}"
            )

        def weighted_dev_sql(size: int) -> str:
            rank_filter = f"FILTER (WHERE neighbor_rank <= {size})"
            return f"sum(sim * dev) {rank_filter} / sum(abs(sim)) {rank_filter}"

        dev_exprs = {f"dev_{size}": weighted_dev_sql(size) for size in sizes}
        vote_totals = self._tallies(
            pairs, {"nearest_voter": "min(neighbor_rank)", **dev_exprs}, sizes
        )
        joined = lookup(
            self.profiles.with_user_avg(pairs),
            vote_totals,
            PAIR_KEYS,
            skewed_like=pairs,
        )
        predictions = (
            self.profiles.prediction(null_to_zero(f"dev_{size}")).alias(
                f"prediction_{size}"
            )
            for size in sizes
        )
        return joined.select(*pairs.columns, "nearest_voter", *predictions)

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Return one row per input row and voting neighbour. ``contribution`` sums to the weighted deviation."""
        contributions = self.votes(pairs).selectExpr(
            *PAIR_KEYS,
            "other_id",
            "sim",
            "rating AS neighbor_rating",
            "sim * dev / sum(abs(sim)) OVER (PARTITION BY user_id, item_id) AS contribution",
        )
        return lookup(pairs, contributions, PAIR_KEYS, "inner")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return repartition_if_small(
        pairs.select(*PAIR_KEYS).filter(has_ids()), *PAIR_KEYS
    ).distinct()
