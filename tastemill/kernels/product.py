"""Sparse matrix multiplication of a tile's two sides, computed a few rows at a time.

A tile arrives as Arrow rows that store the left and right matrix entries as parallel lists in columns
prefixed ``left_`` and ``right_``, and per-row metadata in columns prefixed ``roster_``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.ratings import RANK_SCALE_FACTOR

# Target number of products per slab (a contiguous range of rows), small enough to fit in the CPU cache.
SLAB_PRODUCTS = 1 << 16
# Maximum rows times columns per slab, so that a cell address and a term index pack into one integer sort key.
SLAB_CELLS = 1 << 31
# Below this many matches per entry, as is typical with many shards, joining via cumsum is faster than via repeat.
SHORT_RUN = 4

Columns = dict[str, np.ndarray | pa.Array]
# Maps the terms' left and right entries to the indices of the terms to keep. Must keep all or none of a cell's terms.
TermFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def rank_key(scores: np.ndarray) -> np.ndarray:
    """Convert scores to fixed-point integers with nine decimal places, rounding half away from zero."""
    return (scores * RANK_SCALE_FACTOR + np.copysign(0.5, scores)).astype(np.int64)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and each input id's index into them."""
    encoded = pc.dictionary_encode(pa.array(ids))
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _flatten(table: pa.Table, prefix: str) -> pa.Table:
    """Explode one side's list columns into entries. A row whose entries share a key may store it as a scalar."""
    names = [name for name in table.column_names if name.startswith(prefix)]
    entries = {
        name.removeprefix(prefix): pc.list_flatten(table[name]) for name in names
    }
    for name in {"key", "key_kind"}.intersection(table.column_names):
        entries[name] = table[name].take(pc.list_parent_indices(table[f"{prefix}id"]))
    return pa.table(entries)


def _reorder_columns(entries: pa.Table, order: np.ndarray) -> dict[str, np.ndarray]:
    columns = zip(entries.column_names, entries.columns)
    return {
        name: (values if name == "carried" else values.to_numpy()).take(order)
        for name, values in columns
    }


def stable_argsort(codes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small integers, using NumPy's much faster plain sort."""
    return np.sort((codes << 32) | np.arange(len(codes))) & 0xFFFFFFFF


class Block:
    """The left side of one or more tiles: ``entries`` sorted by row and key, and metadata (``roster``) sorted by row.

    ``key_codes`` encode the join keys as small integers, preserving equality and order. A combiner that ranks results
    sets ``floors`` to the minimum score that it can use for each row, on the scale that it compares scores in.
    """

    floors: np.ndarray | None = None

    def __init__(self, entries: pa.Table, roster: pa.Table):
        keys, key_indices = _factorize(entries["key"].to_numpy())
        self._keys = pd.Index(keys)
        self._has_kinds = "key_kind" in entries.column_names
        self.n_codes, codes = len(keys) * (1 + self._has_kinds), self._codes(
            entries, key_indices
        )

        self.row_ids, row_of = _factorize(
            np.concatenate((entries["id"].to_numpy(), roster["id"].to_numpy()))
        )
        roster = roster.take(pc.index_in(self.row_ids, roster["id"]))
        self.roster = dict(zip(roster.column_names, roster.columns))

        # Summing in key order makes a cell's value bitwise identical regardless of which tile contains it.
        order = stable_argsort(codes)
        order = order[stable_argsort(row_of[order])]
        self.entries = _reorder_columns(entries, order)
        self.row_of = row_of[order]
        self.key_codes = codes[order]
        self.row_starts = np.searchsorted(self.row_of, np.arange(len(self.row_ids) + 1))

    def _codes(self, entries: pa.Table, key_indices: np.ndarray) -> np.ndarray:
        return (
            2 * key_indices + entries["key_kind"].to_numpy()
            if self._has_kinds
            else key_indices
        )

    def wanted(self, right: pa.Table) -> pa.Table:
        """Semi-join the right entries against the block's keys, replacing each key with its ``key_code``."""
        codes = self._codes(right, self._keys.get_indexer(right["key"].to_numpy()))
        values = right.select(
            [name for name in right.column_names if name not in ("key", "key_kind")]
        )
        return values.append_column("key_code", pa.array(codes)).filter(codes >= 0)

    @cached_property
    def carried(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct ``carried`` keys, ascending (row, key) codes and weights. The last two end in a sentinel."""
        lists = self.roster["carried"].combine_chunks()
        key, weights = map(np.asarray, lists.flatten().flatten())
        keys, key_indices = _factorize(key)
        codes = lists.value_parent_indices().to_numpy() * (len(keys) + 1) + key_indices
        return pa.array(keys), np.append(codes, -1), np.append(weights, 0.0)

    @cached_property
    def listed(self) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
        """The neighbour ids, ascending (row, neighbour) codes plus a sentinel, and their ranks and similarities."""
        lengths = (
            pc.list_value_length(self.roster["neighbor_ids"])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        ids, codes = _factorize(pc.list_flatten(self.roster["neighbor_ids"]).to_numpy())
        codes += np.repeat(np.arange(len(lengths)) * (len(ids) + 1), lengths)
        order = np.argsort(codes)
        sims = pc.list_flatten(self.roster["sims"]).to_numpy()
        return (
            pd.Index(ids),
            np.append(codes[order], -2),
            ranges(1, lengths).astype(np.int32)[order],
            sims[order],
        )


class Tile:
    """The entries that a task multiplies at once. ``left`` is sorted by row and key, ``right`` by key.

    ``roster`` holds the caller's metadata for each row, aligned with ``row_ids``.
    """

    def __init__(self, table: pa.Table):
        self.scope, self.shard, self.n_shards = (
            table[name][0].as_py() for name in ("scope", "shard", "n_shards")
        )
        names = [name for name in table.column_names if name.startswith("roster_")]
        roster = pa.table({name.removeprefix("roster_"): table[name] for name in names})
        block = Block(
            _flatten(table, "left_"), roster.filter(pc.is_valid(roster["id"]))
        )
        # A small block matches few of a shard's entries, so encode and filter them one chunk at a time.
        right = _flatten(table, "right_")
        chunks = (
            right.slice(start, SLAB_PRODUCTS)
            for start in range(0, max(len(right), 1), SLAB_PRODUCTS)
        )
        self._pair_up(block, pa.concat_tables(map(block.wanted, chunks)))

    def _pair_up(self, block: Block, right: pa.Table) -> None:
        self.block, self.left, self.roster = block, block.entries, block.roster
        self.row_ids, self.row_of, self.row_starts = (
            block.row_ids,
            block.row_of,
            block.row_starts,
        )

        self.right = _reorder_columns(
            right, stable_argsort(right["key_code"].to_numpy())
        )
        self._right_keys = self.right.pop("key_code")
        self.col_ids, self.col_of = _factorize(self.right["id"])

        lengths = np.bincount(self._right_keys, minlength=block.n_codes)
        self.n_partners = lengths[block.key_codes]
        self.first_partner = (np.cumsum(lengths) - lengths)[block.key_codes]
        # Arrow's memory pool would otherwise retain freed pages, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()

    def add_columns(self, ids: np.ndarray) -> None:
        """Add the given ids to the tile's columns, even if they have no entries."""
        all_ids = np.union1d(self.col_ids, ids)
        self.col_ids, self.col_of = (
            all_ids,
            np.searchsorted(all_ids, self.col_ids)[self.col_of],
        )

    def keep_upper_triangle(self) -> None:
        """Restrict each row to the columns with a higher id than its own."""
        order = np.lexsort((self.col_of, self._right_keys))
        self.right, self.col_of = {
            name: values[order] for name, values in self.right.items()
        }, self.col_of[order]
        bases = np.append(self._right_keys, 0) * len(self.col_ids)
        ends = self.first_partner + self.n_partners
        min_codes = (
            bases[self.first_partner]
            + np.searchsorted(self.col_ids, self.row_ids, "right")[self.row_of]
        )
        self.first_partner = np.clip(
            np.searchsorted(bases[:-1] + self.col_of, min_codes),
            self.first_partner,
            ends,
        )
        self.n_partners = ends - self.first_partner

    def carried_overlap(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray | int]:
        """Return the dot product and number of common keys of the ``carried`` vectors for each pair of entries."""
        if "carried" not in self.right:
            return 0, 0
        vectors, (keys, codes, weights) = (
            self.right["carried"].take(right).combine_chunks(),
            self.block.carried,
        )
        pair, (key, weight) = vectors.value_parent_indices().to_numpy(), map(
            np.asarray, vectors.flatten().flatten()
        )
        probes = (
            self.row_of[left[pair]] * (len(keys) + 1)
            + pc.index_in(key, keys).fill_null(len(keys)).to_numpy()
        )
        indices = np.searchsorted(codes[:-1], probes)
        shared = codes[indices] == probes
        return np.bincount(
            pair, shared * weight * weights[indices], len(left)
        ), np.bincount(pair, shared, len(left))

    def partners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the given left entries to the right entries on key, returning the left and right index of each match."""
        counts = self.n_partners[entries]
        if (n_terms := counts.sum()) >= SHORT_RUN * len(entries):
            return np.repeat(entries, counts), ranges(
                self.first_partner[entries], counts
            )
        stops = np.cumsum(counts)
        run_ids = np.cumsum(np.bincount(stops)[:n_terms])
        return entries.take(run_ids), np.arange(n_terms) + (
            self.first_partner[entries] - stops + counts
        ).take(run_ids)

    def runs(
        self, only: np.ndarray | None = None, added: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the half-open row range ``(start, stop)`` of each slab."""
        max_rows = max(SLAB_CELLS // max(len(self.col_ids), 1), 1)
        n_products = self.n_partners if only is None else self.n_partners * only
        cumulative_cost = np.concatenate(([0], np.cumsum(n_products)))[self.row_starts]
        if added is not None:
            cumulative_cost[1:] += np.cumsum(added)
        start = 0
        while start < len(self.row_ids):
            stop = (
                np.searchsorted(
                    cumulative_cost, cumulative_cost[start] + SLAB_PRODUCTS, "right"
                )
                - 1
            )
            stop = min(max(stop, start + 1), start + max_rows)
            yield start, stop
            start = stop

    def slabs(
        self,
        only: np.ndarray | None = None,
        added: np.ndarray | None = None,
        sieve: TermFilter | None = None,
    ) -> Iterator[Slab]:
        """Compute the product lazily, one range of rows at a time.

        ``only`` is a mask of the left entries to include, and ``added`` bounds the cells that the caller adds per row.
        """
        return (
            Slab(self, start, stop, only, sieve)
            for start, stop in self.runs(only, added)
        )


class Slab:
    """The cells of the product that have at least one term, for a contiguous range of rows.

    For each term, ``left`` and ``right`` index the two entries multiplied and ``cell_of`` its cell. For each cell,
    ``row`` and ``col`` give its coordinates, and ``any_left`` and ``any_right`` the entries of a representative term.
    """

    def __init__(
        self,
        tile: Tile,
        start: int,
        stop: int,
        only: np.ndarray | None,
        sieve: TermFilter | None = None,
    ):
        self.rows = slice(start, stop)
        self.row_ids = tile.row_ids[start:stop]
        self.entries = np.arange(tile.row_starts[start], tile.row_starts[stop])
        self.left, self.right = tile.partners(
            self.entries if only is None else self.entries[only[self.entries]]
        )
        if sieve is not None:
            selected = sieve(self.left, self.right)
            self.left, self.right = self.left[selected], self.right[selected]
        self._n_cols = max(len(tile.col_ids), 1)

        # Group terms by cell with a sort, whose cost is independent of tile width. The first term represents the cell.
        addresses = (tile.row_of[self.left] - start) * self._n_cols + tile.col_of[
            self.right
        ]
        codes = np.sort((addresses << 32) | np.arange(len(addresses)))
        order, addresses = codes & 0xFFFFFFFF, codes >> 32
        is_first = np.diff(addresses, prepend=-1) != 0
        starts = np.flatnonzero(is_first)
        self.cell_of = np.empty_like(order)
        self.cell_of[order] = np.cumsum(is_first) - 1
        self._speakers = order[starts]
        self._addresses = addresses[starts]
        self._cells = np.arange(len(starts))
        self.row = self._addresses // self._n_cols
        self.col = self._addresses - self.row * self._n_cols

    @cached_property
    def any_left(self) -> np.ndarray:
        return self.left[self._speakers]

    @cached_property
    def any_right(self) -> np.ndarray:
        return self.right[self._speakers]

    def total(self, terms: np.ndarray | None = None) -> np.ndarray:
        """Sum ``terms`` by cell, or count each cell's terms if no values are given."""
        return np.bincount(self.cell_of, terms, len(self.row))

    def add_cells(self, row: np.ndarray, col: np.ndarray) -> None:
        """Add the given distinct cells if missing. New cells have no terms, ``any_left`` or ``any_right``."""
        row, col = np.stack((row, col))[:, self.find(row, col) < 0]
        addresses = np.concatenate((self._addresses, row * self._n_cols + col))
        cells = np.append(self._cells, np.arange(len(row)) + len(self.row))
        order = np.argsort(addresses, kind="stable")
        self._addresses, self._cells = addresses[order], cells[order]
        self.row, self.col = np.concatenate((self.row, row)), np.concatenate(
            (self.col, col)
        )

    def find(self, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        """Return the cell index for each row and column pair, or -1 if there is no such cell."""
        addresses = row * self._n_cols + col
        if not len(self._cells):
            return np.full(len(addresses), -1)
        indices = self._addresses[:-1].searchsorted(addresses)
        return np.where(self._addresses[indices] == addresses, self._cells[indices], -1)

    def leading(
        self, row: np.ndarray, quota: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each row's first ``quota`` candidates once sorted by row, and their count per row."""
        counts = np.bincount(row, minlength=len(self.row_ids))
        n_selected = np.minimum(counts, quota)
        return ranges(np.cumsum(counts) - counts, n_selected), n_selected

    def best(
        self,
        row: np.ndarray,
        col: np.ndarray,
        keys: np.ndarray,
        quota: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and column of each row's top ``quota`` candidates in rank order, and their count per row."""
        # Pack (row, descending key, column) into one integer sort key. Use dense ranks if the keys would overflow it.
        desc_keys = keys.max(initial=0) - keys
        if (int(desc_keys.max(initial=0)) + 1) * len(
            self.row_ids
        ) * self._n_cols >= 2**63:
            desc_keys = np.unique(desc_keys, return_inverse=True)[1]
        codes = np.sort(
            (row * (desc_keys.max(initial=0) + 1) + desc_keys) * self._n_cols + col
        )
        indices, n_selected = self.leading(row, quota)
        return (
            np.repeat(np.arange(len(n_selected)), n_selected),
            codes[indices] % self._n_cols,
            n_selected,
        )

    def lists(self, lengths: np.ndarray, **values: np.ndarray) -> Columns:
        """Group flat ``values`` into list columns, with one output row per non-empty row of the slab."""
        non_empty = lengths > 0
        offsets = np.concatenate(([0], np.cumsum(lengths[non_empty]))).astype(np.int32)
        lists = {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in values.items()
        }
        return {"id": self.row_ids[non_empty], **lists}
