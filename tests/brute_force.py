"""Dense NumPy reference implementations for verifying results that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np

from tastemill.plans import common_sql as sql
from tests.comparing import collect_rows, run_sql


class DenseRatingMatrix:
    """User-item matrix of the latest ratings in a data directory, with derived statistics and similarities."""

    def __init__(self, data_dir: str, table: str = "ratings"):
        rows = collect_rows(
            run_sql(
                f"SELECT user_id, item_id, rating FROM ({sql.select_latest(table)})",
                data_dir,
            )
        )
        self.users = sorted({row[0] for row in rows})
        self.items = sorted({row[1] for row in rows})
        self.row = {user: idx for idx, user in enumerate(self.users)}
        self.col = {item: idx for idx, item in enumerate(self.items)}
        self.stars = np.full((len(self.users), len(self.items)), np.nan)
        for user, item, rating in rows:
            self.stars[self.row[user], self.col[item]] = rating
        self.rated = ~np.isnan(self.stars)
        self.global_mean, self.means = np.nanmean(self.stars), np.nanmean(
            self.stars, axis=1
        )

        centered = np.nan_to_num(self.stars - self.means[:, None])
        scale = np.where(centered > 0, 5 - self.means[:, None], self.means[:, None] - 1)
        self.dev = np.divide(
            centered, scale, out=np.zeros_like(centered), where=np.abs(centered) > 1e-13
        )
        unit_vectors = self.dev / np.maximum(
            np.linalg.norm(self.dev, axis=1, keepdims=True), 1e-300
        )
        self.cosine = unit_vectors @ unit_vectors.T
        self.n_common = self.rated.astype(float) @ self.rated.T
        rating_counts = self.rated.sum(axis=1)
        self.jaccard = self.n_common / (
            rating_counts[:, None] + rating_counts - self.n_common
        )

    def neighbors(self, k: int, sims: np.ndarray | None = None) -> list[tuple]:
        """Return each user's top ``k`` neighbors as ``(user, neighbor, rank, sim)``, using cosine by default."""
        sims = self.cosine if sims is None else sims
        rows = []
        for i, user_sims in enumerate(sims.round(9)):
            ranked = [
                j
                for j in np.argsort(-user_sims, kind="stable")
                if j != i and user_sims[j] != 0
            ]
            rows += [
                (self.users[i], self.users[j], rank, sims[i, j])
                for rank, j in enumerate(ranked[:k], 1)
            ]
        return rows

    def sharing_a_bin(self, memberships: list[tuple]) -> np.ndarray:
        """Return the cosine similarity matrix with 0 for user pairs that share no bin."""
        membership_matrix = np.zeros(
            (len(self.users), 1 + max(bin_id for _, bin_id in memberships))
        )
        for user, bin_id in memberships:
            membership_matrix[self.row[user], bin_id] = 1
        return self.cosine * (membership_matrix @ membership_matrix.T > 0)

    def next_watches(self, candidates: np.ndarray) -> list[tuple]:
        """Return each user's top 10 candidates as ``(user, rank, item, score)``.

        An item's score is the summed Jaccard similarity of those among the user's 50 nearest neighbors who rated it.
        """
        weights = np.zeros_like(self.jaccard)
        for user, neighbor, _, sim in self.neighbors(50, self.jaccard):
            weights[self.row[user], self.row[neighbor]] = sim
        rows, popularity = [], self.rated.sum(axis=0)
        for user, scores, is_candidate in zip(
            self.users, weights @ self.rated, candidates
        ):
            order = np.lexsort((-popularity, -scores.round(9)))
            top_cols = order[is_candidate[order]][:10]
            rows += [
                (user, rank, self.items[col], scores[col])
                for rank, col in enumerate(top_cols, 1)
            ]
        return rows

    def predict(
        self, user: int | None, item: int | None, neighbor_ids: list[int]
    ) -> float:
        if user not in self.row:
            return self.global_mean
        row, col = self.row[user], self.col.get(item)
        raters = [
            self.row[other]
            for other in neighbor_ids
            if col is not None and self.rated[self.row[other], col]
        ]
        dev = (
            self.cosine[row, raters]
            @ self.dev[raters, col]
            / np.abs(self.cosine[row, raters]).sum()
            if raters
            else 0
        )
        return self.means[row] + dev * (
            5 - self.means[row] if dev > 0 else self.means[row] - 1
        )

    def ask_all_raters(
        self, user: int | None, item: int | None, sims: np.ndarray
    ) -> float:
        if user not in self.row or item not in self.col:
            return self.predict(user, item, [])
        row, col = self.row[user], self.col[item]
        weights = sims[row] * self.rated[:, col] * (sims[row].round(9) != 0)
        dev = weights @ self.dev[:, col] / np.abs(weights).sum() if weights.any() else 0
        return self.means[row] + dev * (
            5 - self.means[row] if dev > 0 else self.means[row] - 1
        )


def held_out(data_dir: str, table: str = "test_ratings") -> list[tuple]:
    """Return the valid ``(user, item, rating)`` rows of a table."""
    return collect_rows(
        run_sql(
            f"SELECT user_id, item_id, rating FROM ({sql.select_valid(table)})",
            data_dir,
        )
    )
