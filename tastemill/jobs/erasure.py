"""Hard-delete accounts from the stored ratings and neighbor lists.

A regular store retains earlier versions, which would still contain the deleted rows. Both tables are therefore stored
in a dedicated directory, called a *generation*. An erasure writes a full new generation and then switches to it. The
old one is deleted only if the same instance wrote it. The library deletes nothing else: generations from earlier runs
are listed by :meth:`AccountStore.to_purge`, and an erasure is complete only once their owner has deleted them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.saved_models import LISTS
from tastemill.operators.joins import (
    lookup,
    split_by_key_match,
    repartition_if_small,
    union_all,
)
from tastemill.operators.neighbors import find_neighbors, explode_neighbor_lists
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import (
    PAIR_KEYS,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastemill.sources.files import ManagedDirectory
from tastemill.sources.scratch import materialize, scratch_scope
from tastemill.sources.store import Store
from tastemill.sources.tables import RATING_SCHEMA


def get_active_users(cutoff: datetime, *logs: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` with a valid rating at or after ``cutoff``."""
    recent = (
        filter_valid_ratings(log)
        .filter(F.col("rated_at") >= F.lit(cutoff))
        .select("user_id")
        for log in logs
    )
    return materialize(union_all(recent).distinct(), "active")


class AccountStore:
    """Stores each user's current ratings and ten nearest neighbors at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)
        self._own: ManagedDirectory | None = None

    @property
    def is_filled(self) -> bool:
        """Whether a generation has been written."""
        return "generation" in self._store.properties

    def ratings(self) -> DataFrame:
        """Read the stored ratings."""
        return self._read("ratings", RATING_SCHEMA)

    def lists(self) -> DataFrame:
        """Read the stored neighbor lists."""
        return self._read("lists", LISTS.schema)

    def fill(self, ratings: DataFrame) -> None:
        """Store the latest ratings from a rating log, along with each user's neighbors."""
        self._switch_to(
            get_latest_ratings(repartition_if_small(ratings, *PAIR_KEYS)),
            find_neighbors,
        )

    def erase_all_but(self, retained_users: DataFrame) -> DataFrame:
        """Delete all users not in ``retained_users`` and return the updated neighbor rows with their ``old_rank``.

        Similarities between retained users don't change, so only lists that contained a deleted user are recomputed.
        """
        old_lists = self.lists().join(retained_users, "user_id", "semi")
        pairs = materialize(explode_neighbor_lists(old_lists), "standing")
        retained_pairs, deleted_pairs = split_by_key_match(
            pairs, retained_users.toDF("other_id"), "other_id"
        )
        affected_users = materialize(
            deleted_pairs.select("user_id").distinct(), "bereft"
        )
        ratings = lookup(self.ratings(), retained_users, "user_id", "semi")
        unaffected = old_lists.join(affected_users, "user_id", "anti")
        self._switch_to(
            ratings,
            lambda profiles: unaffected.unionByName(
                find_neighbors(profiles, users=affected_users)
            ),
        )
        old_ranks = retained_pairs.selectExpr(
            "user_id", "other_id", "neighbor_rank AS old_rank"
        )
        return explode_neighbor_lists(self.lists()).join(
            old_ranks, ["user_id", "other_id"], "left"
        )

    def to_purge(self) -> list[str]:
        """List superseded or incomplete generations from earlier runs. They may still contain deleted users' rows."""
        return self._store.unused_folders()

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._store.spark.read.schema(schema).parquet(
            f"{self._store.properties['generation']}/{name}"
        )

    def _switch_to(
        self, ratings: DataFrame, build_neighbor_lists: Callable[[Profiles], DataFrame]
    ) -> None:
        """Write a new generation and make it current.

        The neighbor search reads the stored ratings. Its scratch copies are deleted as soon as the lists are written.
        """
        with self._store.change() as txn:
            generation = ManagedDirectory(txn.spark, txn.new_folder("generations"))
            ratings.write.parquet(f"{generation.path}/ratings")
            stored_ratings = txn.spark.read.schema(ratings.schema).parquet(
                f"{generation.path}/ratings"
            )
            with scratch_scope(txn.spark):
                build_neighbor_lists(Profiles.of(stored_ratings)).write.parquet(
                    f"{generation.path}/lists"
                )
            txn.properties["generation"] = generation.path
        if self._own is not None:
            self._own.remove()
        self._own = generation
