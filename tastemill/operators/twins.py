"""Pairwise user similarity with duplicate users grouped into equivalence classes.

Each class is represented by its lowest user id, and only that user is compared. All pairs within a class also collapse
to one row, so ten thousand duplicates produce ten thousand membership rows instead of fifty million pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.crowds import FINGERPRINT_COLUMNS, fingerprint_vectors
from tastemill.operators.joins import lookup
from tastemill.operators.profiles import Profiles
from tastemill.operators.search import (
    SearchInputs,
    overlap_similarity,
    compute_overlaps,
)
from tastemill.operators.threshold import find_similar_pairs
from tastemill.sources.scratch import materialize


@dataclass(frozen=True)
class UserEquivalenceClasses:
    """Groups of equivalent users. ``members`` holds each user's profile columns, ``class_id`` and ``class_size``."""

    profiles: Profiles
    members: DataFrame

    @classmethod
    def by_movies(cls, profiles: Profiles) -> UserEquivalenceClasses:
        """Group users who rated the same movies and are therefore equivalent under Jaccard similarity."""
        return cls._by(profiles, "key")

    @classmethod
    def by_taste(cls, profiles: Profiles) -> UserEquivalenceClasses:
        """Group users who have the same movies and weights and are therefore equivalent under cosine similarity."""
        return cls._by(profiles, "key", "weight")

    @classmethod
    def _by(cls, profiles: Profiles, *hash_cols: str) -> UserEquivalenceClasses:
        fingerprints_df = fingerprint_vectors(
            profiles.vectors(), *hash_cols
        ).withColumnRenamed("id", "user_id")
        users_df = materialize(
            profiles.users.join(fingerprints_df, "user_id"), "prints"
        )
        classes_df = users_df.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("user_id").alias("class_id"), F.count("*").alias("class_size")
        )
        return cls(
            profiles,
            materialize(
                lookup(users_df, classes_df, FINGERPRINT_COLUMNS).drop(
                    *FINGERPRINT_COLUMNS
                ),
                "members",
            ),
        )

    def representatives(self) -> DataFrame:
        """Return the representative row of ``members`` for each class."""
        return self.members.filter("user_id = class_id")

    def jaccard_pairs(self) -> DataFrame:
        """Return ``n_common, n_union, sim`` for pairs ``class_id <= other_class_id`` in which two users share a movie."""
        overlaps_df = compute_overlaps(
            SearchInputs.within(self._vectors(), self.profiles.extent)
        )
        cross_class_df = overlaps_df.withColumn(
            "sim", overlap_similarity("jaccard")
        ).selectExpr(
            "id AS class_id",
            "other_id AS other_class_id",
            "n_common",
            "size + other_size - n_common AS n_union",
            "sim",
        )
        duplicated_df = self.representatives().filter("class_size > 1")
        return cross_class_df.union(
            duplicated_df.selectExpr("class_id", "class_id", "n_items", "n_items", "1D")
        )

    def cosine_pairs(self, min_sim: float, min_common: int = 1) -> DataFrame:
        """Return ``n_common, sim`` for pairs ``class_id <= other_class_id`` that meet both thresholds.

        Requires classes built with :meth:`by_taste`.
        """
        cross_class_df = find_similar_pairs(self._vectors(), min_sim, min_common).toDF(
            "class_id", "other_class_id", "n_common", "sim"
        )
        duplicated_df = self.representatives().filter(
            f"class_size > 1 AND user_norm > 0 AND n_items >= {min_common}"
        )
        return cross_class_df.union(
            duplicated_df.selectExpr("class_id", "class_id", "n_items", "1D")
        )

    def expand(self, class_pairs_df: DataFrame) -> DataFrame:
        """Expand class pairs into all their user pairs ``user_id < other_id``, keeping the other columns."""
        members_df = self.members.select("class_id", "user_id")
        metric_cols = class_pairs_df.columns[2:]
        left_expanded_df = materialize(
            lookup(
                members_df,
                materialize(class_pairs_df, "class_pairs"),
                "class_id",
                "inner",
            ),
            "half_expanded",
        )
        other_members_df = members_df.toDF("other_class_id", "other_id")
        user_pairs_df = lookup(
            left_expanded_df.repartition("user_id"),
            other_members_df,
            "other_class_id",
            "inner",
            skewed_like=left_expanded_df,
        )
        return user_pairs_df.filter(
            "class_id != other_class_id OR user_id < other_id"
        ).selectExpr(
            "least(user_id, other_id) AS user_id",
            "greatest(user_id, other_id) AS other_id",
            *metric_cols,
        )

    def _vectors(self) -> DataFrame:
        return materialize(
            self.profiles.vectors(self.representatives()), "representatives"
        )
