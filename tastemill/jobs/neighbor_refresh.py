"""Incrementally refresh the stored table of each user's nearest neighbors as new ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.functions.ratings import EPSILON
from tastemill.jobs.current_ratings import CURRENT, upsert_current
from tastemill.jobs.saved_models import ENTRIES, USER_SCHEMA
from tastemill.operators.joins import lookup, materialize_if_large
from tastemill.operators.neighbors import (
    DEFAULT_K,
    find_neighbors,
    explode_neighbor_lists,
    update_neighbors,
)
from tastemill.operators.profiles import Profiles
from tastemill.sources.scratch import materialize, scratch_scope
from tastemill.sources.store import Transaction, Snapshot, Store, Table, latest_by_key

# A user's profile entries are current only if their version matches the user's latest row.
USERS = Table("users", USER_SCHEMA, latest_by_key("user_id"))
# A row with a null rank is a tombstone for its pair.
NEIGHBORS = Table(
    "neighbors",
    "user_id BIGINT, other_id BIGINT, neighbor_rank INT, sim DOUBLE",
    latest_by_key("user_id", "other_id"),
)


def read_neighbors(store: Snapshot) -> DataFrame:
    """Read the neighbor table, excluding tombstones: ``user_id, other_id, neighbor_rank, sim``."""
    return store.read(NEIGHBORS).filter("neighbor_rank IS NOT NULL")


def refresh_neighbors(
    ratings: DataFrame, store: Store, k: int = DEFAULT_K
) -> DataFrame:
    """Upsert ``ratings``, then insert, update or delete only the neighbor rows that changed.

    Returns every pair in the old or new table, with its old and new rank and similarity.
    """
    if store.properties.get("k", k) != k:
        raise ValueError(
            f"the table at {store.path} holds {store.properties['k']} neighbours per user, not {k}"
        )
    old_neighbors = read_neighbors(store)
    with store.change() as txn:
        txn.properties["k"] = k
        upserted = upsert_current(txn, ratings)
        profiles = (
            _upsert_profiles(txn, upserted)
            if store.version
            else _write_profiles(txn, upserted)
        )
        if "k" in store.properties:
            neighbor_lists = update_neighbors(old_neighbors, profiles, upserted, k)
        else:
            neighbor_lists = find_neighbors(profiles, k)
        comparison = _join_old_and_new(
            old_neighbors, explode_neighbor_lists(neighbor_lists)
        )
        changes = comparison.filter(
            f"NOT old_rank <=> new_rank OR abs(old_sim - new_sim) > {EPSILON}"
        )
        txn.append(
            NEIGHBORS,
            changes.selectExpr(
                "user_id", "other_id", "new_rank AS neighbor_rank", "new_sim AS sim"
            ),
        )
    return _join_old_and_new(old_neighbors, read_neighbors(store))


def _write_profiles(txn: Transaction, histories: DataFrame) -> Profiles:
    """Write and return profiles built from full rating histories. In a new store, these cover all users."""
    profiles = Profiles.of(histories)
    txn.append(USERS, profiles.users)
    txn.append(ENTRIES, profiles.entries)
    return profiles


def _upsert_profiles(txn: Transaction, new_ratings: DataFrame) -> Profiles:
    """Upsert the profiles of users in ``new_ratings`` and return the current profiles of all users."""
    histories = lookup(
        txn.read_unfolded(CURRENT),
        new_ratings.select("user_id").distinct(),
        "user_id",
        "semi",
    )
    with scratch_scope(txn.spark):
        _write_profiles(txn, materialize_if_large(histories, "histories"))
    users = materialize(txn.read_versioned(USERS), "users")
    join_keys = ["user_id", "version"]
    entries = lookup(
        txn.read_versioned(ENTRIES), users.select(*join_keys), join_keys, "semi"
    )
    return Profiles.from_tables(
        users.drop("version"), materialize(entries.drop("version"), "entries")
    )


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"neighbor_rank": f"{prefix}_rank", "sim": f"{prefix}_sim"}
        )

    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), ["user_id", "other_id"], "full"
    )
    return joined.select(
        "user_id", "other_id", "old_rank", "new_rank", "old_sim", "new_sim"
    )
