"""Overlapping random user bins that limit the candidates in approximate nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Binning:
    """Assigns each user to ``replication`` of ``n_bins`` bins, or to all of them if there are fewer.

    Searching within bins costs about ``replication ** 2 / n_bins`` times as much as an exact search.
    """

    n_bins: int = 10
    replication: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_bins < 1 or self.replication < 1:
            raise ValueError(
                f"bins and replication must be at least 1, not {self.n_bins} and {self.replication}"
            )

    @property
    def bins_per_user(self) -> int:
        """The effective replication factor, capped at ``n_bins``."""
        return min(self.replication, self.n_bins)

    def bins(self) -> Column:
        """Return the bin ids for the row's ``user_id`` in ascending order. Deterministic for a given id and seed."""
        hashed_bins = f"transform(sequence(0, {self.n_bins - 1}), bin -> (xxhash64({self.seed}, user_id, bin) AS lot, bin))"
        return F.expr(
            f"sort_array(slice(sort_array({hashed_bins}), 1, {self.bins_per_user}).bin)"
        )

    def memberships(self, users: DataFrame) -> DataFrame:
        """Explode each row of ``users`` into one ``user_id, bin_id`` row per assigned bin."""
        return users.select("user_id", F.explode(self.bins()).alias("bin_id"))
