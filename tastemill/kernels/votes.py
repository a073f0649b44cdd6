"""Kernels that collect and aggregate neighbour ratings to predict a queried (user, movie) pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.product import (
    SLAB_PRODUCTS,
    Block,
    Columns,
    Slab,
    Tile,
    rank_key,
)
from tastemill.kernels.sweep import Combiner


def _iter_neighbor_raters(
    tile: Tile,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indexes of each vote's query (left entry), rating (right entry) and neighbour in ``Block.listed``."""
    neighbors, pair_keys, _, _ = tile.block.listed
    neighbor_slots = neighbors.get_indexer(tile.col_ids)[tile.col_of]
    for start, stop in tile.runs():
        query_idx, rating_idx = tile.partners(
            np.arange(tile.row_starts[start], tile.row_starts[stop])
        )
        lookup_keys = (
            tile.row_of[query_idx] * (len(neighbors) + 1) + neighbor_slots[rating_idx]
        )
        low, high = pair_keys[:-1].searchsorted(
            np.multiply((start, stop), len(neighbors) + 1)
        )
        positions = low + pair_keys[low:high].searchsorted(lookup_keys)
        matches = np.flatnonzero(pair_keys[positions] == lookup_keys)
        yield query_idx[matches], rating_idx[matches], positions[matches]


def neighbor_votes(tile: Tile) -> Iterator[Columns]:
    """Yield one row per queried (user, movie) pair and rater in the user's neighbour list in the roster."""
    _, _, ranks, sims = tile.block.listed
    for query_idx, rating_idx, neighbor_idx in _iter_neighbor_raters(tile):
        yield {
            "user_id": tile.left["id"][query_idx],
            "item_id": tile.left["key"][query_idx],
            "other_id": tile.right["id"][rating_idx],
            "neighbor_rank": ranks[neighbor_idx],
            "sim": sims[neighbor_idx],
            "rating": tile.right["rating"][rating_idx],
            "dev": tile.right["dev"][rating_idx],
        }


def neighbor_roster(
    block: Block,
    tiles: Iterator[Tile],
    nearest: Callable[[Tile], Iterator[Columns]],
    fold: Combiner,
) -> pa.Table:
    """Build the neighbour lists of a block's users by combining the results of all its tiles."""
    schema = pa.schema(
        {
            "id": pa.int64(),
            "neighbor_ids": pa.list_(pa.int64()),
            "sims": pa.list_(pa.float64()),
        }
    )
    batches = (
        [cols["id"], cols["other_ids"], cols["scores"]]
        for cols in fold(block, map(nearest, tiles))
    )
    return pa.Table.from_batches(
        [pa.record_batch(cols, schema=schema) for cols in batches], schema
    )


def vote_tallies(
    block: Block, tiles: Iterator[Tile], sizes: Sequence[int]
) -> Iterator[Columns]:
    """Aggregate :func:`neighbor_votes` per (user, movie), with ``dev_<size>`` for each of the ascending ``sizes``."""
    (_, _, ranks, sims), n_queries = block.listed, len(block.row_of)
    bucket_by_rank = np.searchsorted(sizes, np.arange(ranks.max(initial=0) + 1))
    counts = np.zeros(n_queries, np.int64)
    min_ranks = np.full(n_queries, len(bucket_by_rank), ranks.dtype)
    weighted_devs, weights = np.zeros((2, n_queries, len(sizes) + 1))
    for tile in tiles:
        for query_idx, rating_idx, neighbor_idx in _iter_neighbor_raters(tile):
            rank = ranks[neighbor_idx]
            sim = sims[neighbor_idx]
            cells = query_idx * (len(sizes) + 1) + bucket_by_rank[rank]
            np.add.at(
                weighted_devs.reshape(-1), cells, sim * tile.right["dev"][rating_idx]
            )
            np.add.at(weights.reshape(-1), cells, np.abs(sim))
            np.add.at(counts, query_idx, 1)
            np.minimum.at(min_ranks, query_idx, rank)
    for matched_idx in np.array_split(
        np.flatnonzero(counts), n_queries // SLAB_PRODUCTS + 1
    ):
        cum_devs = weighted_devs[matched_idx].cumsum(axis=1).T
        cum_weights = weights[matched_idx].cumsum(axis=1).T
        devs = np.divide(
            cum_devs, cum_weights, out=np.zeros_like(cum_devs), where=cum_weights > 0
        )
        yield {
            "user_id": block.entries["id"][matched_idx],
            "item_id": block.entries["key"][matched_idx],
            "n_neighbors": counts[matched_idx],
            "nearest_voter": min_ranks[matched_idx],
            "total_weight": cum_weights[-1],
            "pull": cum_devs[-1],
            **{f"dev_{size}": dev for size, dev in zip(sizes, devs)},
        }


def sum_item_based_votes(tile: Tile) -> Iterator[Columns]:
    """For each queried (user, movie) pair, sum the user's similarity-weighted deviations on the movie's neighbours.

    A user's row holds both their ratings and the queried movies, which are flagged by ``asked``.
    """
    col_idx = (
        pc.index_in(tile.left["key"], pa.array(tile.col_ids)).fill_null(-1).to_numpy()
    )
    for start, stop in tile.runs(only=tile.left["asked"]):
        entries = np.arange(tile.row_starts[start], tile.row_starts[stop])
        is_query = tile.left["asked"][entries]
        rated, (query_idx, similar) = entries[
            ~is_query & (col_idx[entries] >= 0)
        ], tile.partners(entries[is_query])
        pair_keys = np.append(
            tile.row_of[rated] * len(tile.col_ids) + col_idx[rated], -1
        )
        lookup_keys = tile.row_of[query_idx] * len(tile.col_ids) + tile.col_of[similar]
        positions = pair_keys[:-1].searchsorted(lookup_keys)
        hits = np.flatnonzero(pair_keys[positions] == lookup_keys)
        (queries, group_idx), sims = (
            np.unique(query_idx[hits], return_inverse=True),
            tile.right["sim"][similar[hits]],
        )
        yield {
            "user_id": tile.left["id"][queries],
            "item_id": tile.left["key"][queries],
            "pull": np.bincount(
                group_idx, sims * tile.left["dev"][rated[positions[hits]]], len(queries)
            ),
            "weight": np.bincount(group_idx, sims, len(queries)),
        }


def sum_user_based_votes(tile: Tile, measures: tuple[str, ...]) -> Iterator[Columns]:
    """For each queried (user, movie) pair with a vote, sum the similarity-weighted deviations of the movie's raters.

    For movies that the roster lists as ``polled``, votes from raters with the movie in ``carried`` are aggregated
    elsewhere, assuming they overlap with the user only on carried movies. A correction is added for any extra overlap.
    """
    n_lookups = np.diff(
        np.append(0, np.cumsum(tile.n_partners * tile.left["asked"]))[tile.row_starts]
    )
    for slab in tile.slabs(only=~tile.left["asked"], added=n_lookups):
        dot = np.append(
            slab.total(
                tile.left["weight"][slab.left] * tile.right["weight"][slab.right]
            ),
            0.0,
        )
        n_common = np.append(slab.total(), 0)
        is_query = tile.left["asked"][slab.entries]
        query_idx, rating_idx, cells = _find_candidate_raters(
            tile, slab, queries := slab.entries[is_query]
        )
        group_idx = (
            np.cumsum(is_query)[query_idx - tile.row_starts[slab.rows.start]] - 1
        )
        sums = {
            "user_id": tile.left["id"][queries],
            "item_id": tile.left["key"][queries],
        }
        overlap = list(
            map(
                np.add,
                (dot[cells], n_common[cells]),
                tile.carried_overlap(query_idx, rating_idx),
            )
        )
        for measure in measures:
            weights = _vote_weights(tile, measure, query_idx, rating_idx, *overlap)
            sums[f"{measure}_pull"] = np.bincount(
                group_idx, weights * tile.right["dev"][rating_idx], len(queries)
            )
            sums[f"{measure}_weight"] = np.bincount(
                group_idx, np.abs(weights), len(queries)
            )
        yield sums
        if "polled" in tile.roster:
            yield _pool_corrections(tile, slab, measures, dot[:-1], n_common[:-1])


def _find_candidate_raters(
    tile: Tile, slab: Slab, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, rating index and user-pair cell (or -1) per rater who may share a movie with the user."""
    query_idx, rating_idx = tile.partners(queries)
    if "carried" in tile.right:
        return (
            query_idx,
            rating_idx,
            slab.find(
                tile.row_of[query_idx] - slab.rows.start, tile.col_of[rating_idx]
            ),
        )
    is_candidate = np.zeros(len(tile.col_ids), bool)
    is_candidate[slab.col] = True
    candidates = np.flatnonzero(is_candidate.take(tile.col_of.take(rating_idx)))
    cells = slab.find(
        tile.row_of[query_idx[candidates]] - slab.rows.start,
        tile.col_of[rating_idx[candidates]],
    )
    matches = candidates[cells >= 0]
    return query_idx[matches], rating_idx[matches], cells[cells >= 0]


def _vote_weights(
    tile: Tile,
    measure: str,
    left: np.ndarray,
    right: np.ndarray,
    dot: np.ndarray,
    n_common: np.ndarray,
) -> np.ndarray:
    """Compute the similarity weight of each right entry's user for the left entry's user, given their overlap."""
    if measure == "cosine":
        sims = np.where(rank_key(dot) == 0, 0.0, dot)
    else:
        sims = n_common / (
            tile.left["size"][left] + tile.right["size"][right] - n_common
        )
    return sims * tile.right["n_voters"][right] if "n_voters" in tile.right else sims


def _pool_corrections(
    tile: Tile,
    slab: Slab,
    measures: tuple[str, ...],
    dot: np.ndarray,
    n_common: np.ndarray,
) -> Columns:
    polled = (
        tile.roster["polled"]
        .take(np.arange(slab.rows.start, slab.rows.stop))
        .combine_chunks()
    )
    user_idx = polled.value_parent_indices().to_numpy()
    item_ids = polled.flatten().to_numpy()
    rater_items = tile.right["carried"].take(slab.any_right).combine_chunks()
    cell, (key, weight) = rater_items.value_parent_indices().to_numpy(), map(
        np.asarray, rater_items.flatten().flatten()
    )
    keys, slots = np.unique(np.concatenate((item_ids, key)), return_inverse=True)
    query_keys, rating_keys = np.split(
        np.concatenate((user_idx, slab.row[cell])) * len(keys) + slots, [len(user_idx)]
    )
    group_idx = np.searchsorted(query_keys, rating_keys)
    is_match = np.append(query_keys, -1)[group_idx] == rating_keys
    group_idx = group_idx[is_match]
    cell = cell[is_match]
    devs = weight[is_match] * tile.right["norm"][slab.any_right[cell]]

    user_pairs = (slab.any_left, slab.any_right)
    sums = {"user_id": slab.row_ids[user_idx], "item_id": item_ids}
    carried = tile.carried_overlap(*user_pairs)
    for measure in measures:
        exact = _vote_weights(
            tile, measure, *user_pairs, dot + carried[0], n_common + carried[1]
        )[cell]
        pooled = _vote_weights(tile, measure, *user_pairs, *carried)[cell]
        sums[f"{measure}_pull"] = np.bincount(
            group_idx, (exact - pooled) * devs, len(user_idx)
        )
        sums[f"{measure}_weight"] = np.bincount(
            group_idx, np.abs(exact) - np.abs(pooled), len(user_idx)
        )
    return sums
