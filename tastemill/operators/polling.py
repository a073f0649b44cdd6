"""Vote aggregation over long neighbour lists without materializing the lists.

Hundreds of neighbours per user take many times the space of the ratings. Scoring a batch of pairs doesn't require
storing them: a task computes the lists for a block of users, rereads the ratings, and sums the votes for their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from tastemill.kernels import matches
from tastemill.kernels.sweep import TopKCombiner
from tastemill.kernels.votes import neighbor_roster, vote_tallies
from tastemill.operators.joins import lookup
from tastemill.operators.neighbors import (
    to_user_lists,
    find_neighbors,
    explode_neighbor_lists,
)
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.operators.rules import SimilarityRule
from tastemill.operators.search import (
    select_contributing_entries,
    find_nearest_for_long_queries,
)
from tastemill.operators.tiles import chain_products
from tastemill.session import BLOCK_ENTRIES, SHARD_ENTRIES
from tastemill.sources.scratch import materialize

VOTE_TOTALS_SCHEMA = "user_id BIGINT, item_id BIGINT, n_neighbors BIGINT, nearest_voter INT, total_weight DOUBLE, pull DOUBLE"


@dataclass(frozen=True)
class LazyNeighborSearch:
    """A deferred exact search for the ``k`` nearest neighbours of all users or of those in ``users``."""

    profiles: Profiles
    k: int
    rule: SimilarityRule
    users: DataFrame | None = None

    @property
    def is_worth_deferring(self) -> bool:
        """Whether all users' lists together exceed one shard and are computed by a full scan.

        The pruned search for ``is_crowded`` inputs requires materialized lists.
        """
        limit = SHARD_ENTRIES.of(self.profiles.users.sparkSession)
        return (
            self.k <= limit < self.profiles.n_users * self.k
            and not self.profiles.comparison().is_crowded
        )

    def lists(self, users: DataFrame | None = None) -> DataFrame:
        """Run the search and return all neighbour lists, or only those of ``users``."""
        return find_neighbors(
            self.profiles,
            self.k,
            self.rule,
            users=self.users if users is None else self._of(users),
        )

    def tallies(self, query_pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Compute the ``VOTE_TOTALS_SCHEMA`` columns and each ``dev_<size>`` for a table of distinct pairs.

        Users whose rating history exceeds one block are excluded; see :meth:`prolific_votes`.
        """
        query_users = materialize(
            self._of(query_pairs).filter(
                f"n_items <= {BLOCK_ENTRIES.of(query_pairs.sparkSession)}"
            ),
            "askers",
        )
        eligible_pairs = lookup(
            query_pairs, query_users.select("user_id"), "user_id", "semi"
        )
        (n_users, n_ratings), n_pairs = (
            query_users.selectExpr("count(*)", "coalesce(sum(n_items), 0)").first(),
            query_pairs.count(),
        )
        is_cosine, sizes = self.rule.measure == "cosine", sorted(set(sizes))
        vectors = select_contributing_entries(
            self.profiles.vectors(query_users), self.rule
        ).drop("size" if is_cosine else "weight")
        value_expr = "unit_dev AS weight" if is_cosine else "n_items AS size"
        nearest = partial(matches.nearest, k=self.k, **vars(self.rule))
        return chain_products(
            (vectors, eligible_pairs.selectExpr("user_id AS id", "item_id AS key")),
            self.profiles.entries.selectExpr(
                "user_id AS id", "item_id AS key", value_expr, "dev"
            ),
            partial(
                neighbor_roster,
                nearest=nearest,
                fold=TopKCombiner(self.k, exact=not is_cosine),
            ),
            partial(vote_tallies, sizes=sizes),
            VOTE_TOTALS_SCHEMA + "".join(f", dev_{size} DOUBLE" for size in sizes),
            census=Row(
                n_rows=n_users,
                n_left=n_ratings + n_pairs,
                n_right=self.profiles.extent.n_entries,
            ),
            n_values=n_users * self.k + n_pairs * (len(sizes) + 2),
        )

    def prolific_votes(self, query_pairs: DataFrame) -> DataFrame | None:
        """Return one row per vote for the few users whose history exceeds one block, or None if there are none."""
        if not self.profiles.comparison().has_long_queries:
            return None
        heavy_users = materialize(
            self._of(query_pairs).filter(
                f"n_items > {BLOCK_ENTRIES.of(query_pairs.sparkSession)}"
            ),
            "askers",
        )
        if heavy_users.isEmpty():
            return None
        lists = to_user_lists(
            find_nearest_for_long_queries(
                self.profiles.comparison(heavy_users), self.k, self.rule
            )
        )
        ratings = self.profiles.entries.selectExpr(
            "user_id AS other_id", "item_id", "dev"
        )
        candidate_votes = lookup(
            ratings,
            materialize(explode_neighbor_lists(lists), "voters"),
            "other_id",
            "inner",
        )
        return candidate_votes.join(
            lookup(query_pairs, heavy_users.select("user_id"), "user_id", "semi"),
            PAIR_KEYS,
            "semi",
        )

    def _of(self, users: DataFrame) -> DataFrame:
        """Return the profiles of the ``users`` that this search covers."""
        known_users = self.profiles.users.join(
            users.select("user_id").distinct(), "user_id", "semi"
        )
        return (
            known_users
            if self.users is None
            else known_users.join(
                self.users.select("user_id").distinct(), "user_id", "semi"
            )
        )
