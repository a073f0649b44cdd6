"""Similarity measures and eligibility rules for neighbour selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.ratings import rank_key

SIMILARITY_MEASURES = ("cosine", "jaccard")


@dataclass(frozen=True)
class SimilarityRule:
    """A similarity measure and the conditions a pair must meet in addition to a non-zero similarity."""

    measure: str = "cosine"
    positive_only: bool = False
    min_common: int = 1

    def __post_init__(self) -> None:
        if self.measure not in SIMILARITY_MEASURES:
            raise ValueError(
                f"measure must be one of {SIMILARITY_MEASURES}, not {self.measure!r}"
            )

    def compared(self, sim_col: str) -> Column:
        """Return the ranking key: cosine similarity at nine decimals, or the exact Jaccard similarity."""
        return rank_key(sim_col) if self.measure == "cosine" else F.col(sim_col)


COSINE = SimilarityRule()
POSITIVE_COSINE = SimilarityRule(positive_only=True)
JACCARD = SimilarityRule("jaccard")
