"""Vector similarity kernels: all-pairs overlaps, top-k nearest neighbors and overlaps of specified pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np

from tastemill.functions.ratings import RANK_SCALE_FACTOR
from tastemill.kernels.product import Columns, Slab, Tile, rank_key

# Number of hash buckets for a slab's cells (a power of two), and the odd multiplier that spreads rows across them.
PREFILTER_BUCKETS = 1 << 16
PREFILTER_HASH_MULTIPLIER = 40_503
# Prefiltering pays off once a row has this many terms, across all shards, per top-k result.
TERMS_PER_RESULT = 64


def _dot(tile: Tile, slab: Slab) -> np.ndarray:
    explicit_dot = slab.total(
        tile.left["weight"][slab.left] * tile.right["weight"][slab.right]
    )
    return (
        explicit_dot + tile.carried_overlap(slab.any_left, slab.any_right)[0]
        if "carried" in tile.right
        else explicit_dot
    )


def _count_common(tile: Tile, slab: Slab) -> np.ndarray:
    explicit_count = slab.total(
        tile.right["counts"][slab.right] if "counts" in tile.right else None
    )
    return (
        explicit_count + tile.carried_overlap(slab.any_left, slab.any_right)[1]
        if "carried" in tile.right
        else explicit_count
    )


def _similarity(tile: Tile, slab: Slab, measure: str) -> np.ndarray:
    if measure == "cosine":
        return np.clip(_dot(tile, slab), -1.0, 1.0)
    n_common = _count_common(tile, slab)
    return n_common / (
        tile.left["size"][slab.any_left] + tile.right["size"][slab.any_right] - n_common
    )


def overlaps(tile: Tile, ascending_only: bool) -> Iterator[Columns]:
    """Yield the dot product and common key count of vectors that share a key. ``owner``, if present, overrides ``id``."""
    if ascending_only:
        tile.keep_upper_triangle()
    for slab in tile.slabs():
        yield {
            "scope": np.full(len(slab.row), tile.scope, np.int32),
            "id": tile.left.get("owner", tile.left["id"])[slab.any_left],
            "other_id": tile.col_ids[slab.col],
            "size": tile.left["size"][slab.any_left],
            "other_size": tile.right["size"][slab.any_right],
            "n_common": _count_common(tile, slab),
            "dot": _dot(tile, slab),
        }


def _prefilter_terms(
    tile: Tile, measure: str, needed: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of terms whose cell may reach its row's similarity threshold ``needed``, without sorting.

    Each hash bucket sums the maximum contribution of every term in its cells. Contributions are non-negative, so the
    sum is an upper bound for each of those cells.
    """
    if measure == "cosine":
        upper_bounds = np.maximum(
            tile.left["weight"].take(left) * tile.right["weight"].take(right), 0.0
        )
    else:
        upper_bounds = 1 / np.maximum(
            tile.left["size"].take(left), tile.right["size"].take(right)
        )
    rows = tile.row_of.take(left)
    buckets = (rows * PREFILTER_HASH_MULTIPLIER + tile.col_of.take(right)) & (
        PREFILTER_BUCKETS - 1
    )
    return np.flatnonzero(
        np.bincount(buckets, upper_bounds).take(buckets) >= needed.take(rows)
    )


def nearest(
    tile: Tile, k: int, measure: str, positive_only: bool, min_common: int
) -> Iterator[Columns]:
    """Yield the ``k`` most similar right vectors for each left vector, excluding self-matches.

    If the block has score thresholds (``floors``), only matches that meet them are returned, in no guaranteed order.
    """
    thresholds, prefilter = tile.block.floors, None
    is_selective = tile.n_partners.sum() * tile.n_shards > TERMS_PER_RESULT * k * len(
        tile.row_ids
    )
    if (
        is_selective
        and thresholds is not None
        and "carried" not in tile.right
        and (thresholds > 0).any()
    ):
        needed = (
            thresholds / RANK_SCALE_FACTOR if measure == "cosine" else thresholds
        ) - 1 / RANK_SCALE_FACTOR
        prefilter = partial(_prefilter_terms, tile, measure, needed)
    for slab in tile.slabs(sieve=prefilter):
        metrics = {"scores": _similarity(tile, slab, measure)}
        # Jaccard similarities are ratios of counts with no accumulated rounding error, so they compare exactly.
        keys = rank_key(metrics["scores"]) if measure == "cosine" else metrics["scores"]
        is_candidate = keys > 0 if positive_only else keys != 0
        if thresholds is not None:
            is_candidate &= keys >= thresholds[slab.rows][slab.row]
        if min_common > 1:
            metrics["n_commons"] = _count_common(tile, slab)
            is_candidate &= metrics["n_commons"] >= min_common
        cells = np.flatnonzero(is_candidate)
        cells = cells[slab.row_ids[slab.row[cells]] != tile.col_ids[slab.col[cells]]]
        lengths = np.bincount(slab.row[cells], minlength=len(slab.row_ids))
        if thresholds is None or lengths.max() > k:
            keys = (
                keys[cells]
                if measure == "cosine"
                else np.searchsorted(np.unique(keys[cells]), keys[cells])
            )
            row, col, lengths = slab.best(slab.row[cells], slab.col[cells], keys, k)
            cells = slab.find(row, col)
        top_k_metrics = {name: values[cells] for name, values in metrics.items()}
        yield slab.lists(
            lengths, other_ids=tile.col_ids[slab.col[cells]], **top_k_metrics
        )


def pair_overlaps(tile: Tile) -> Iterator[Columns]:
    """Yield the dot product and common key count of each requested vector pair within this shard.

    A left row's entries pair one ``owner`` with itself and with each other vector identified by ``key``.
    """
    is_self_pair = tile.left["owner"] == tile.left["key"]
    for slab in tile.slabs():
        weights = tile.right["weight"][slab.right]
        self_mask = is_self_pair[slab.left]
        pair_idx = np.repeat(
            np.arange(len(slab.entries)), tile.n_partners[slab.entries]
        )
        yield {
            "id": tile.left["owner"][slab.entries],
            "other_id": tile.left["key"][slab.entries],
            "n_common": np.bincount(
                pair_idx, slab.total(self_mask)[slab.cell_of], len(slab.entries)
            ),
            "dot": np.bincount(
                pair_idx,
                weights * slab.total(weights * self_mask)[slab.cell_of],
                len(slab.entries),
            ),
        }


def prospects(tile: Tile) -> Iterator[Columns]:
    """Estimate the probe cost and benefit for each vector and user segment that share a key (see ``operators.probes``)."""
    for slab in tile.slabs():
        weights = tile.left["weight"][slab.left]
        agreement = np.where(
            weights > 0,
            tile.right["liking"][slab.right],
            tile.right["disliking"][slab.right],
        )
        yield {
            "id": slab.row_ids[slab.row],
            "scope": tile.col_ids[slab.col],
            "n_products": slab.total(tile.right["n_raters"][slab.right]),
            "promise": slab.total(weights * weights * agreement),
        }
