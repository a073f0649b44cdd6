"""Exact top-N movie recommendations for any score with an upper bound, without a full user-movie cross join.

1. Score a small head of the catalogue for every user: the movies with the highest appeal, and those with the lowest
   ids, which win ties.
2. A user's top N is final once the bound rules out all remaining movies. Other users continue through progressively
   wider tiers in descending order of appeal, pruning tiles that cannot change their top N.
3. Some models can also generate every candidate for a user's top N. A user switches to that *shortlist* as soon as it
   costs no more than the next tier, so the total cost stays close to that of the cheaper strategy.

Many movies may share the maximum appeal. They are placed in separate tiles, so that when only they can tie a user's
last recommendation, pruning depends on their ids alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import rank_key
from tastemill.operators import any_predictor
from tastemill.operators.any_predictor import (
    null_safe_user_key,
    top_n_per_user,
    tiled_cross_join,
)
from tastemill.operators.joins import union_all
from tastemill.operators.ranking import add_row_numbers
from tastemill.operators.ratings import PAIR_KEYS
from tastemill.sources.scratch import materialize

# The number of movies in each half of the head tier, and the factor by which later tiers grow in width.
FIRST_TIER_SIZE = 128
TIER_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class TieredSearch:
    """A top-N search ranked by ``score``, which adds ``prediction`` to pairs that have their user and movie columns.

    ``bound`` is an expression over the user columns and ``max_appeal``: an upper bound on the score of any movie with
    at most that appeal. Where it is null, every tile is scored. ``shortlist`` maps users to key-only candidate pairs
    that include their top N; if it is set, each user needs a ``shortlist_cost``, measured in rows.
    """

    score: Callable[[DataFrame], DataFrame]
    bound: Column
    shortlist: Callable[[DataFrame], DataFrame] | None = None

    def best_movies(self, users: DataFrame, movies: DataFrame) -> DataFrame:
        """Return the :func:`top_n_per_user` results for a table of ``users``, exact up to each user's ``quota``.

        ``movies`` is a table of candidate movies, each with a non-null ``movie_appeal``.
        """
        max_quota = users.agg(F.max("quota")).first()[0] or 1
        recs = []
        pending_users = users.selectExpr(
            "*", "bigint(NULL) AS last_key", "bigint(NULL) AS last_id"
        )
        has_max_appeal = F.col("movie_appeal") == F.lit(
            movies.agg(F.max("movie_appeal")).first()[0]
        )
        for tier, n_columns, remaining in _iter_tiers(movies, has_max_appeal):
            pairs = self._candidates(pending_users, tier, n_columns, recs)
            scored = union_all(
                [self.score(pairs).select(*PAIR_KEYS, "prediction"), *recs]
            )
            recs = [
                top_n_per_user(
                    scored,
                    (
                        max_quota
                        if recs or self.shortlist
                        else min(max_quota, 2 * FIRST_TIER_SIZE)
                    ),
                )
            ]

            remaining_bounds = (
                remaining.groupBy(has_max_appeal.alias("is_peak"))
                .agg(*_bound_aggregates())
                .collect()
            )
            if not remaining_bounds:
                break
            cutoffs = recs[0].select(
                null_safe_user_key(), "rec_rank", rank_key("prediction"), "item_id"
            )
            # Force a sort-merge join: most users get the same movies, so millions of rows can compress enough to be broadcast.
            cutoffs = cutoffs.toDF("asker", "quota", "last_key", "last_id").hint(
                "merge"
            )
            tiered_users = pending_users.filter(~self._changes_over(n_columns)).select(
                *users.columns, null_safe_user_key()
            )
            with_cutoffs = tiered_users.join(
                cutoffs, ["asker", "quota"], "left"
            ).withColumn("list_is_open", F.lit(False))
            for _, max_appeal, lowest_id in remaining_bounds:
                with_cutoffs = with_cutoffs.withColumns(
                    {"max_appeal": F.lit(max_appeal), "lowest_id": F.lit(lowest_id)}
                )
                with_cutoffs = with_cutoffs.withColumn(
                    "list_is_open", F.col("list_is_open") | self._can_enter()
                )
            pending_users = materialize(
                with_cutoffs.filter("list_is_open").select(*pending_users.columns),
                "waiting",
            )
            if pending_users.isEmpty():
                break
        return recs[0]

    def _candidates(
        self,
        pending_users: DataFrame,
        tier: DataFrame,
        n_columns: int,
        recs: list[DataFrame],
    ) -> DataFrame:
        """Return the pairs to score next: those in the tier's unpruned tiles, plus shortlisted pairs not in ``recs``."""
        uses_shortlist = self._changes_over(n_columns)
        tiles = tiled_cross_join(
            pending_users.filter(~uses_shortlist), tier, n_columns, *_bound_aggregates()
        ).filter(self._can_enter())
        pairs = tiles.selectExpr(
            *pending_users.drop("last_key", "last_id").columns, "inline(movies)"
        )
        if self.shortlist is None or pending_users.filter(uses_shortlist).isEmpty():
            return pairs
        shortlisted = self.shortlist(pending_users.filter(uses_shortlist)).select(
            *PAIR_KEYS
        )
        return union_all(
            [
                pairs,
                (
                    shortlisted.subtract(recs[0].select(*PAIR_KEYS))
                    if recs
                    else shortlisted.distinct()
                ),
            ]
        )

    def _changes_over(self, n_columns: int) -> Column:
        """Whether a user's shortlist costs no more than a tier of this width."""
        return (
            F.col("shortlist_cost") <= n_columns * any_predictor.TILE_MOVIES
            if self.shortlist
            else F.lit(False)
        )

    def _can_enter(self) -> Column:
        """Whether a movie with appeal <= ``max_appeal`` and id >= ``lowest_id`` could enter a user's top N."""
        margin = rank_key(self.bound.cast("double")) - F.col("last_key")
        return F.coalesce(
            (margin > 0) | ((margin == 0) & F.expr("lowest_id < last_id")), F.lit(True)
        )


def _bound_aggregates() -> list[Column]:
    return [
        F.max("movie_appeal").alias("max_appeal"),
        F.min("item_id").alias("lowest_id"),
    ]


def _iter_tiers(
    movies: DataFrame, has_max_appeal: Column
) -> Iterator[tuple[DataFrame, int, DataFrame]]:
    """Yield each tier's movies with their tile ``column``, the number of tile columns, and the remaining movies."""
    head_halves = (
        movies.orderBy(*sort_cols, "item_id").limit(FIRST_TIER_SIZE)
        for sort_cols in ([F.desc("movie_appeal")], [])
    )
    head = materialize(union_all(head_halves).dropDuplicates(["item_id"]), "head")
    remaining = movies.join(head.select("item_id"), "item_id", "anti")
    yield head.withColumn("column", F.lit(0)), 1, remaining

    ranked = add_row_numbers(remaining, [F.desc("movie_appeal"), "item_id"], "column")
    padding = -ranked.filter(has_max_appeal).count() % any_predictor.TILE_MOVIES
    ranked = ranked.withColumn(
        "column", F.col("column") + F.when(has_max_appeal, 0).otherwise(padding)
    )
    ranked = ranked.withColumn(
        "column", F.expr(f"column div {any_predictor.TILE_MOVIES}")
    )
    n_columns_left = math.ceil((ranked.count() + padding) / any_predictor.TILE_MOVIES)
    width = 1
    while n_columns_left:
        width = min(width, n_columns_left)
        yield ranked.filter(f"column < {width}"), width, ranked.filter(
            f"column >= {width}"
        )
        ranked = ranked.filter(f"column >= {width}").withColumn(
            "column", F.col("column") - width
        )
        n_columns_left = n_columns_left - width
        width = width * TIER_GROWTH_FACTOR
