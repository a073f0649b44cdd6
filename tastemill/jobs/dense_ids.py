"""Map sparse user and movie ids to contiguous 1-based ids, as required to index a fixed-size matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.operators.joins import lookup
from tastemill.operators.ranking import add_row_numbers
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.sources.rating_files import IdSpace, write_rating_files
from tastemill.sources.store import Snapshot, Store, Table

ID_MAPPING_TABLES = {
    "user_id": Table("users", "user_id BIGINT, dense_user_id BIGINT"),
    "item_id": Table("movies", "item_id BIGINT, dense_item_id BIGINT"),
}


def assign_dense_ids(ratings: DataFrame, name: str, store: Store) -> DataFrame:
    """Return the valid ``ratings`` with ``dense_user_id`` and ``dense_item_id`` from the store's mapping tables.

    New ids get the next available dense ids in ascending order; existing mappings never change. The remapped ratings
    are also written to the store as rating files under ``name``, atomically with the new mappings.
    """
    mapped = ratings = filter_valid_ratings(ratings)
    with store.change() as txn:
        for key, table in ID_MAPPING_TABLES.items():
            n_existing = txn.properties.get(f"n_{table.name}", 0)
            new_ids = add_row_numbers(
                ratings.select(key).distinct().join(txn.read(table), key, "anti"),
                [key],
                "place",
            )
            if n_new := new_ids.count():
                txn.append(
                    table,
                    new_ids.selectExpr(key, f"place + {n_existing + 1} AS dense_{key}"),
                )
            txn.properties[f"n_{table.name}"] = n_existing + n_new
            mapped = lookup(mapped, txn.read(table), key, "inner", skewed_like=ratings)
        dense = mapped.selectExpr(
            "dense_user_id AS user_id", "dense_item_id AS item_id", "rating", "rated_at"
        )
        write_rating_files(dense, name, txn)
    return mapped.select(*ratings.columns, "dense_user_id", "dense_item_id")


def get_id_space(store: Snapshot) -> IdSpace:
    """Return the user and movie counts to declare for the store's rating files."""
    return IdSpace(
        store.properties.get("n_users", 0), store.properties.get("n_movies", 0)
    )
