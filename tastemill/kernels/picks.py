"""Kernels that multiply neighbour weights by rating deviations and select the top-k cells per row.

A NaN weight, used as each user's self-similarity, excludes every cell it contributes to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from tastemill.functions.ratings import MAX_RATING, MIN_RATING
from tastemill.kernels.product import Columns, Slab, Tile, ranges, rank_key

# Initial scan depth per requested result, and the factor it grows by while a row's top-k is unresolved.
DEEPENING = 8
# Cost of one ranking lookup (in multiplications) and the fixed overhead of using a ranking (in lookups).
LOOKUP_COST = 0.5
INITIAL_LOOKUPS = 1_000
# Maximum number of sorted rankings cached across the slabs of a tile.
RANKING_CACHE_SIZE = 16


class VoteScorer:
    """Score a tile's cells by weighted vote and select the top-k per row.

    ``factors`` holds a numerator term (``pull``) and a weight for each left and right entry. Each cell sums the
    products of its left and right factors.

    Users who rated most of the catalogue would add a catalogue-sized number of terms to every row that has them as a
    neighbour. To handle this skew, a list much longer than the rest of its row is sorted into a *ranking*, shared by
    left entries with equal ``ranking_keys``, and only a prefix is scanned. An unscanned cell's score is bounded by
    assuming that all the row's rankings vote like the best unscanned entry among them. Rows whose top-k does not beat
    this bound are scanned deeper (the threshold algorithm of Fagin, Lotem and Naor).
    """

    def __init__(
        self,
        tile: Tile,
        factors: tuple[np.ndarray, np.ndarray],
        ranking_keys: np.ndarray,
        score: Callable,
    ):
        self._tile, (self._left, self._right), self._score = tile, factors, score
        self._chart_of = (
            tile.first_partner * len(ranking_keys)
            + np.unique(ranking_keys, return_inverse=True)[1]
        )

    def best(self, quotas: np.ndarray, with_unvoted: bool) -> Iterator[Columns]:
        """Yield each row's top columns by ``score(row, col, pull, weight)``, optionally including unvoted columns."""
        tile, scan_depth = self._tile, DEEPENING * quotas
        # Keep the cache local: an attribute would form a reference cycle and retain this tile while later ones run.
        first_entries = {}
        get_ranking = lru_cache(RANKING_CACHE_SIZE)(self._sorted_list)
        while (pending := scan_depth > 0).any():
            use_ranking = self._worth_charting(scan_depth[tile.row_of])
            n_lists = (
                np.bincount(tile.row_of[use_ranking], minlength=len(scan_depth))
                + with_unvoted
            )
            for slab in tile.slabs(
                pending[tile.row_of] & ~use_ranking,
                np.clip(scan_depth * n_lists, 0, len(tile.col_ids)),
            ):
                if pending[slab.rows].any():
                    entries = slab.entries[use_ranking[slab.entries]]
                    ranking_ids = self._chart_of[entries]
                    entry_groups = [
                        entries[ranking_ids == ranking_id]
                        for ranking_id in np.unique(ranking_ids)
                    ]
                    rankings = [
                        get_ranking(
                            first_entries.setdefault(self._chart_of[group[0]], group[0])
                        )
                        for group in entry_groups
                    ]
                    results, unresolved = self._count(
                        slab,
                        entry_groups,
                        rankings,
                        scan_depth[slab.rows],
                        quotas[slab.rows],
                        with_unvoted,
                    )
                    scan_depth[slab.rows] *= DEEPENING * unresolved
                    yield results

    def _worth_charting(self, scan_depth: np.ndarray) -> np.ndarray:
        """Return a mask of left entries for which ranking lookups are cheaper than multiplying the full list."""
        tile = self._tile
        use_ranking = (
            (0 < scan_depth)
            & (scan_depth < self._tile.n_partners)
            & ~np.isnan(self._left[0])
        )
        while True:
            n_cells = np.bincount(
                tile.row_of, np.where(use_ranking, scan_depth, tile.n_partners)
            )[tile.row_of]
            if not (
                too_short := use_ranking
                & (tile.n_partners < LOOKUP_COST * (n_cells + INITIAL_LOOKUPS))
            ).any():
                return use_ranking
            use_ranking &= ~too_short

    def _sorted_list(self, entry: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank the right entries matching a left entry by the score of that entry's vote alone.

        Return the entries in descending score order and each column's 1-based rank (0 if absent).
        """
        tile = self._tile
        matches = self._tile.partners(np.array([entry]))[1]
        cols = tile.col_of[matches]
        col_ranks = np.zeros(len(tile.col_ids), np.int32)
        scores = self._score(
            tile.row_of[entry], cols, *self._left[:, [entry]] * self._right[:, matches]
        )
        order = np.lexsort((cols, -rank_key(scores)))
        col_ranks[cols[order]] = np.arange(1, len(cols) + 1)
        return matches[order], col_ranks

    def _count(
        self,
        slab: Slab,
        entry_groups: list[np.ndarray],
        rankings: list[tuple[np.ndarray, np.ndarray]],
        scan_depth: np.ndarray,
        quota: np.ndarray,
        with_unvoted: bool,
    ) -> tuple[Columns, np.ndarray]:
        """Scan each ranking to ``scan_depth`` and return the final top-k lists and a mask of unresolved rows."""
        tile = self._tile
        row_offset = slab.rows.start
        n_cols = len(self._tile.col_ids)
        row_groups = [tile.row_of[entries] - row_offset for entries in entry_groups]
        ranking_weight = np.zeros(len(quota))
        unvoted_depth = np.clip(scan_depth, 0, n_cols * with_unvoted)
        slab.add_cells(
            np.repeat(np.arange(len(quota)), unvoted_depth), ranges(0, unvoted_depth)
        )
        for entries, rows, (ranked, _) in zip(entry_groups, row_groups, rankings):
            slab.add_cells(
                np.repeat(rows, scan_depth[rows]),
                tile.col_of[ranked[ranges(0, scan_depth[rows])]],
            )
            ranking_weight[rows] += self._left[1, entries]

        rows = np.flatnonzero((0 < unvoted_depth) & (unvoted_depth < n_cols))
        upper_bounds = [(rows, unvoted_depth[rows], np.zeros((2, len(rows))))]
        sums = np.array(
            [
                slab.total(a[slab.left] * b[slab.right])
                for a, b in zip(self._left, self._right)
            ],
            float,
        )
        for entries, rows, (ranked, col_ranks) in zip(
            entry_groups, row_groups, rankings
        ):
            cells = np.flatnonzero(
                np.isin(slab.row, rows, kind="table") & (col_ranks[slab.col] > 0)
            )
            right_entries = ranked[col_ranks[slab.col[cells]] - 1]
            for total, left, right in zip(sums, self._left, self._right):
                total[cells] += (
                    np.bincount(rows, left[entries])[slab.row[cells]]
                    * right[right_entries]
                )
            next_entries = ranked[scan_depth[rows]]
            bound_factors = (
                self._left[:, entries] / self._left[1, entries] * ranking_weight[rows]
            )
            upper_bounds.append(
                (
                    rows,
                    tile.col_of[next_entries],
                    bound_factors * self._right[:, next_entries],
                )
            )

        scores, valid = self._score(slab.row + row_offset, slab.col, *sums), ~np.isnan(
            sums[1]
        )
        row, col, counts = slab.best(
            slab.row[valid], slab.col[valid], rank_key(scores[valid]), quota
        )
        scores, unresolved = scores[slab.find(row, col)], np.zeros(len(quota), bool)
        last_key, last_col = (
            np.append(0, values)[np.cumsum(counts)]
            for values in (rank_key(scores), col)
        )
        for rows, cols, votes in upper_bounds:
            margin = last_key[rows] - rank_key(
                self._score(rows + row_offset, cols, *votes)
            )
            unresolved[rows] |= (
                (counts < quota)[rows]
                | (margin < 0)
                | (margin == 0) & (cols < last_col[rows])
            )
        resolved = ~unresolved[row]
        return (
            slab.lists(
                counts * ~unresolved,
                other_ids=tile.col_ids[col[resolved]],
                scores=scores[resolved],
            ),
            unresolved,
        )


def _similarity_factors(sims: np.ndarray) -> np.ndarray:
    """Stack the signed similarities (numerator terms) and their absolute values (weights)."""
    return np.stack([sims, np.abs(sims)])


def _deviation_factors(devs: np.ndarray) -> np.ndarray:
    """Stack the deviations (numerator terms) and unit weights, so zero deviations still count."""
    return np.stack([devs, np.ones(len(devs))])


def _prediction(means: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    dev = np.divide(pull, weight, out=np.zeros_like(pull), where=weight > 0)
    return means + dev * np.where(dev > 0, MAX_RATING - means, means - MIN_RATING)


def best_movies(tile: Tile, catalogue_size: int, by_rating: bool) -> Iterator[Columns]:
    """Return each user's top catalogue positions in this shard, including movies that no neighbour rated.

    The score is the predicted rating if ``by_rating``, otherwise the total weight of neighbours who rated the movie.
    """
    quotas = tile.roster["quota"].to_numpy()
    means = tile.roster["user_avg"].to_numpy()
    # A row has votes in at most the tile's existing columns, so this leaves enough unvoted ones to fill any quota.
    n_candidates = len(tile.col_ids) + int(quotas.max(initial=0))
    tile.add_columns(
        np.arange(
            tile.shard, min(catalogue_size, n_candidates * tile.n_shards), tile.n_shards
        )
    )

    def score(
        row: np.ndarray, col: np.ndarray, pull: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        return _prediction(means[row], pull, weight) if by_rating else weight

    # If a user's mean is at a limit of the rating scale, predictions in that direction tie and rank differently.
    ranking_keys = (
        np.sign(tile.left["weight"])
        * (2 + (means >= MAX_RATING) - (means <= MIN_RATING))[tile.row_of]
    )
    factors = _similarity_factors(tile.left["weight"]), _deviation_factors(
        tile.right["dev"]
    )
    return VoteScorer(tile, factors, ranking_keys, score).best(
        quotas, with_unvoted=True
    )


def best_viewers(tile: Tile, n: int) -> Iterator[Columns]:
    """Return each movie's top ``n`` users by predicted rating, among users with a neighbour who rated it."""
    means = np.zeros(len(tile.col_ids))
    means[tile.col_of] = tile.right["user_avg"]
    factors = _deviation_factors(tile.left["dev"]), _similarity_factors(
        tile.right["weight"]
    )
    scorer = VoteScorer(
        tile,
        factors,
        tile.left["dev"],
        lambda _, col, pull, weight: _prediction(means[col], pull, weight),
    )
    return scorer.best(np.full(len(tile.row_ids), n), with_unvoted=False)
