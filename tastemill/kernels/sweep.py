"""Multiply one in-memory block by a stream of shards within a task.

Matrices are transferred as *payloads*: small Arrow tables serialized to bytes that are opaque to Spark. The results of
a block's tiles are combined within the task, so the output size doesn't grow with the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tastemill.kernels.product import (
    SLAB_PRODUCTS,
    Block,
    Columns,
    Tile,
    ranges,
    rank_key,
    stable_argsort,
)

# The input that a payload belongs to.
LEFT, ROSTER, RIGHT = range(3)
# Bytes that a task buffers before splitting them into payloads, and the approximate maximum payload size.
BUFFER_BYTES = 32 * 2**20
PAYLOAD_BYTES = 2**19


def pack_parcels(
    batches: Iterator[pa.RecordBatch], compression: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows by ``part`` and serialize them into payloads, yielding batches with columns ``part, parcel``."""
    for table in _buffer_batches(batches):
        parts = table["part"].to_numpy().astype(np.int64)
        table = table.drop_columns("part").take(stable_argsort(parts))
        part_ids = []
        payloads = []
        step, (distinct, counts) = PAYLOAD_BYTES * len(
            table
        ) // table.nbytes + 1, np.unique(parts, return_counts=True)
        for part, stop, count in zip(distinct, np.cumsum(counts), counts):
            for start in range(stop - count, stop, step):
                part_ids.append(part)
                payloads.append(
                    serialize_table(table[start : min(start + step, stop)], compression)
                )
        yield pa.record_batch(
            {
                "part": pa.array(part_ids, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def serialize_table(table: pa.Table, compression: str | None) -> bytes:
    """Serialize a table to an Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize a table from an Arrow IPC payload."""
    return pa.ipc.open_stream(payload).read_all()


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over payload rows as dicts, copying one row at a time."""
    return (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )


def _joined(tables: Iterable[pa.Table], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables(list(tables) or [schema.empty_table()])


class Combiner:
    """Combines the results of a task's tiles. The base implementation passes them through unchanged.

    ``per_row`` and ``per_entry`` are the number of values kept in memory for each row and each entry of the block.
    """

    per_row = 0
    per_entry = 0

    def __call__(
        self, block: Block, results: Iterator[Iterator[Columns]]
    ) -> Iterator[Columns]:
        return chain.from_iterable(results)


class SumCombiner(Combiner):
    """Groups results by ``keys`` and sums all other columns. Input rows whose values are all zero are dropped."""

    def __init__(self, *keys: str, per_entry: int = 0):
        self._keys, self.per_entry = list(keys), per_entry

    def __call__(
        self, block: Block, results: Iterator[Iterator[Columns]]
    ) -> Iterator[Columns]:
        batches, n_rows, limit = [], 0, SLAB_PRODUCTS
        for columns in chain.from_iterable(results):
            is_nonzero = np.any(
                [
                    values != 0
                    for name, values in columns.items()
                    if name not in self._keys
                ],
                axis=0,
            )
            batches.append(
                pa.record_batch(
                    {name: values[is_nonzero] for name, values in columns.items()}
                )
            )
            n_rows += len(batches[-1])
            if n_rows > limit:
                batches = self._summed(batches)
                n_rows = sum(map(len, batches))
                limit = max(limit, 2 * n_rows)
        for batch in self._summed(batches):
            yield {name: batch[name] for name in batch.column_names}

    def _summed(self, batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not (non_empty := [batch for batch in batches if len(batch)]):
            return []
        table = pa.Table.from_batches(non_empty)
        names = {
            f"{name}_sum": name for name in table.column_names if name not in self._keys
        }
        sums = table.group_by(self._keys, use_threads=False).aggregate(
            [(name, "sum") for name in names.values()]
        )
        return (
            sums.rename_columns(names)
            .select(table.column_names)
            .to_batches(SLAB_PRODUCTS)
        )


class EntrySumCombiner(Combiner):
    """An in-place :class:`SumCombiner` for tiles that each produce one result per block entry, in entry order."""

    per_entry = 2

    def __init__(self, *keys: str):
        self._keys = keys

    def __call__(
        self, block: Block, results: Iterator[Iterator[Columns]]
    ) -> Iterator[Columns]:
        totals, n_entries = {}, len(block.row_of)
        for slabs in results:
            stop = 0
            for columns in slabs:
                start, stop = stop, stop + len(columns[self._keys[0]])
                for name, values in columns.items():
                    if name not in totals:
                        totals[name] = np.zeros(
                            n_entries, values.dtype if name in self._keys else float
                        )
                    totals[name][start:stop] = (
                        values
                        if name in self._keys
                        else totals[name][start:stop] + values
                    )
        for start in range(0, n_entries if totals else 0, SLAB_PRODUCTS):
            yield {
                name: values[start : start + SLAB_PRODUCTS]
                for name, values in totals.items()
            }


@dataclass(frozen=True)
class TopKCombiner(Combiner):
    """Merges lists of at most ``per_row`` candidates into each row's top ``per_row``. Ties go to the lower id.

    Scores are compared at nine decimal places unless ``exact`` is set.
    """

    per_row: int
    exact: bool = False

    def __call__(
        self, block: Block, results: Iterator[Iterator[Columns]]
    ) -> Iterator[Columns]:
        top_k = _TopKBuffer(
            block.row_ids, self.per_row, np.asarray if self.exact else rank_key
        )
        block.floors = top_k.floors
        for lists in chain.from_iterable(results):
            if len(lists["id"]):
                top_k.add(lists)
        yield from top_k.lists()


class _TopKBuffer:
    """Tracks each row's running top ``n`` in ``2 * n`` slots. Scores below a row's ``n``-th best are rejected."""

    def __init__(
        self, row_ids: np.ndarray, n: int, sort_key: Callable[[np.ndarray], np.ndarray]
    ):
        self._row_ids = row_ids
        self._n = n
        self._compared = sort_key
        self._figures = {}
        self._counts = np.zeros(len(row_ids), np.int64)
        self.floors = np.full(len(row_ids), -np.inf)

    def add(self, lists: Columns) -> None:
        rows = self._row_ids.searchsorted(lists["id"])
        parents = lists["scores"].value_parent_indices().to_numpy()
        flat = {
            name: values.flatten().to_numpy()
            for name, values in lists.items()
            if name != "id"
        }
        selected = np.flatnonzero(
            self._compared(flat["scores"]) >= self.floors[rows][parents]
        )
        n_added = np.bincount(parents[selected], minlength=len(rows))
        capacity = 2 * self._n
        if len(full_rows := rows[self._counts[rows] + n_added > capacity]):
            self._thin(full_rows)
        indices = ranges(rows * capacity + self._counts[rows], n_added)
        for name, values in flat.items():
            if name not in self._figures:
                self._figures[name] = np.zeros(
                    (len(self._row_ids), capacity), values.dtype
                )
            self._figures[name].put(indices, values[selected])
        self._counts[rows] += n_added
        self._thin(rows[(self._counts[rows] >= self._n) & np.isinf(self.floors[rows])])

    def lists(self) -> Iterator[Columns]:
        for rows in self._runs(np.flatnonzero(self._counts)):
            self._thin(rows[self._counts[rows] > self._n])
            self._sort(rows)
            indices = ranges(rows * 2 * self._n, self._counts[rows])
            offsets = np.concatenate(([0], np.cumsum(self._counts[rows]))).astype(
                np.int32
            )
            lists = {
                name: pa.ListArray.from_arrays(offsets, buf.take(indices))
                for name, buf in self._figures.items()
            }
            yield {"id": self._row_ids[rows], **lists}

    def _runs(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        step = SLAB_PRODUCTS // max(self._n, 1) + 1
        return (rows[start : start + step] for start in range(0, len(rows), step))

    def _thin(self, all_rows: np.ndarray) -> None:
        """Prune rows with at least ``n`` candidates to their top ``n``, left unordered to avoid a sort."""
        n = self._n
        limits = np.iinfo(self._figures["other_ids"].dtype)
        for rows in self._runs(all_rows):
            ids = self._figures["other_ids"][rows]
            is_filled = np.arange(2 * n) < self._counts[rows, None]
            keys = np.where(
                is_filled, self._compared(self._figures["scores"][rows]), -np.inf
            )
            thresholds = np.partition(keys, n)[:, [n]]
            above = keys > thresholds
            tied = keys == thresholds
            tiebreak_keys = np.where(above, limits.min, np.where(tied, ids, limits.max))
            selected = np.flatnonzero(
                above | tied & (ids <= np.partition(tiebreak_keys, n - 1)[:, [n - 1]])
            )
            for buf in self._figures.values():
                buf[rows, :n] = buf[rows].take(selected).reshape(len(rows), n)
            self._counts[rows], self.floors[rows] = n, thresholds[:, 0]

    def _sort(self, rows: np.ndarray) -> None:
        counts = self._counts[rows]
        slots = np.argsort(self._figures["other_ids"][rows, : counts.max()])
        indices = rows[:, None] * 2 * self._n + slots
        keys = np.where(
            slots < counts[:, None],
            self._compared(self._figures["scores"].take(indices)),
            -np.inf,
        )
        indices = np.take_along_axis(indices, _argsort_descending(keys), 1)
        for buf in self._figures.values():
            buf[rows, : indices.shape[1]] = buf.take(indices)


def _argsort_descending(keys: np.ndarray) -> np.ndarray:
    """Return a stable descending argsort of each row, using NumPy's much faster unstable sorts."""
    order = np.argsort(-keys)
    sorted_keys = np.take_along_axis(keys, order, 1)
    order[:, 1:] |= np.cumsum(sorted_keys[:, 1:] != sorted_keys[:, :-1], axis=1) << 32
    return np.sort(order) & 0xFFFFFFFF


class _StreamedTile(Tile):
    """A tile that reuses an already sorted block."""

    def __init__(
        self, block: Block, right: pa.Table, scope: int, shard: int, n_shards: int
    ):
        self.scope = scope
        self.shard = shard
        self.n_shards = n_shards
        self._pair_up(block, right)


def sweep(
    batches: Iterator[pa.RecordBatch],
    schemas: Sequence[pa.Schema],
    kernel: Callable[[Tile], Iterator[Columns]],
    fold: Combiner,
) -> Iterator[Columns]:
    """Apply ``kernel`` to one block paired with each shard, and combine the results with ``fold``."""
    tables, rows = _read_block_and_shards(batches, schemas)
    block = Block(tables.pop(LEFT), tables.pop(ROSTER))
    return fold(block, map(kernel, _stream_tiles(block, rows, schemas[RIGHT])))


def sweep_twice(
    batches: Iterator[pa.RecordBatch],
    schemas: Sequence[pa.Schema],
    first_pass: Callable[[Block, Iterator[Tile]], pa.Table],
    second_pass: Callable[[Block, Iterator[Tile]], Iterator[Columns]],
) -> Iterator[Columns]:
    """Process two blocks with the same rows, making one pass (``lap``) over the shards for each.

    The output of ``first_pass`` becomes the row metadata of the second block, whose entries arrive as ``ROSTER``.
    """
    tables, rows = _read_block_and_shards(batches, schemas)
    passes = (payload_rows for _, payload_rows in groupby(rows, itemgetter("lap")))
    block = Block(tables.pop(LEFT), schemas[LEFT].empty_table().select(["id"]))
    block = Block(
        tables.pop(ROSTER),
        first_pass(block, _stream_tiles(block, next(passes), schemas[RIGHT])),
    )
    yield from second_pass(block, _stream_tiles(block, next(passes), schemas[RIGHT]))
    if next(passes, None) is not None:
        raise RuntimeError("the laps of a sweep arrived out of order")


def _read_block_and_shards(
    batches: Iterator[pa.RecordBatch], schemas: Sequence[pa.Schema]
) -> tuple[dict[int, pa.Table], Iterator[dict]]:
    """Return the block's tables keyed by side, and an iterator over the shard rows.

    The leading rows, flagged ``opens``, contain the block: each has a ``held`` payload for one ``side``. Any row may
    have a shard payload in ``passing``, and the rows of a shard must be contiguous.
    """
    rows = rows_in(batches)
    tables = {LEFT: [], ROSTER: []}
    peeked_rows = []
    for row in rows:
        if row["held"] is not None:
            tables[row["side"]].append(deserialize_table(row["held"]))
        else:
            peeked_rows.append(row)
        if not row["opens"]:
            break
    return {
        side: _joined(chunks, schemas[side]) for side, chunks in tables.items()
    }, chain(peeked_rows, rows)


def _stream_tiles(
    block: Block, rows: Iterator[dict], schema: pa.Schema
) -> Iterator[Tile]:
    """Yield a tile that pairs the block with each shard in ``rows``."""

    def read_matching_entries(
        payload_rows: Iterator[dict], is_duplicate: bool
    ) -> Iterator[pa.Table]:
        for row in payload_rows:
            if is_duplicate or row["held"] is not None:
                raise RuntimeError(
                    "the parcels of a block and its shards arrived out of order"
                )
            if row["passing"] is not None:
                yield block.wanted(deserialize_table(row["passing"]))

    seen = set()
    schema = block.wanted(schema.empty_table()).schema
    for shard_key, payload_rows in groupby(
        rows, itemgetter("scope", "shard", "n_shards")
    ):
        yield _StreamedTile(
            block,
            _joined(read_matching_entries(payload_rows, shard_key in seen), schema),
            *shard_key,
        )
        seen.add(shard_key)
