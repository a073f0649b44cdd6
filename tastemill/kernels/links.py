"""Message-passing kernels for a graph whose nodes are indexed within partitions.

Each partition's values are serialized as one dense vector, and the edges between two partitions as one tile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tastemill.kernels.sweep import serialize_table, deserialize_table, rows_in


def encode_nodes(
    nodes: pa.Table, key_cols: Sequence[str], value_cols: Sequence[str]
) -> pa.Table:
    """Encode a partition as one row with its sorted node keys and a dense vector for each of ``value_cols``."""
    nodes = nodes.sort_by([(name, "ascending") for name in key_cols])
    vectors = {name: [nodes[name].to_numpy().tobytes()] for name in value_cols}
    return pa.table(
        {
            "part": nodes["part"][:1],
            "nodes": [serialize_table(nodes.select(key_cols), "zstd")],
            **vectors,
        }
    )


def encode_edges(tile: pa.Table, key_cols: Sequence[str]) -> pa.Table:
    """Merge a tile's edge payloads, replacing node keys with indices into the ``source`` and ``target`` partitions."""
    edge_tables = [
        deserialize_table(payload) for payload in tile["parcel"].drop_null().to_pylist()
    ]
    empty_result = tile.select(["source", "target", "parcel"])[:0].append_column(
        "n_targets", pa.array([], pa.int32())
    )
    if not edge_tables:
        return empty_result
    edges = pa.concat_tables(edge_tables, promote_options="default")
    for prefix, how in (("", "inner"), ("to_", "left outer")):
        node_payloads = tile[f"{prefix}nodes"].drop_null().to_pylist()
        join_keys = [f"{prefix}{name}" for name in key_cols]
        nodes = (
            deserialize_table(node_payloads[0]).rename_columns(join_keys)
            if node_payloads
            else edges.select(join_keys)[:0]
        )
        indexed_nodes = nodes.append_column(
            f"{prefix}place", pa.array(np.arange(len(nodes), dtype=np.int32))
        )
        edges = edges.join(indexed_nodes, join_keys, join_type=how, use_threads=False)
    if edges["to_place"].null_count:
        raise ValueError("a link leads to a node that has no constant")
    payload = serialize_table(
        edges.select(["place", "to_place", "weight"]).combine_chunks(), "lz4"
    )
    partition_ids = {name: tile[name][:1] for name in ("source", "target")}
    encoded = pa.table(
        {
            **partition_ids,
            "parcel": [payload],
            "n_targets": pa.array([len(nodes)], pa.int32()),
        }
    )
    return encoded if len(edges) else empty_result


def arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weighted incoming values per node for each run of consecutive tiles with the same ``target``.

    The leading rows, flagged ``opens``, hold the source partitions' ``amounts``, possibly as several partial sums.
    """
    source_vectors, pending_tiles, target, total = {}, [], None, None

    def iter_tiles() -> Iterator[dict]:
        for row in rows_in(batches):
            if row["amounts"] is not None:
                source_vectors[row["part"]] = source_vectors.get(
                    row["part"], 0.0
                ) + np.frombuffer(row["amounts"])
            else:
                pending_tiles.append(row)
            while pending_tiles and not row["opens"]:
                yield pending_tiles.pop(0)
        yield from pending_tiles

    def build_output_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {"part": pa.array([target], pa.int32()), "amounts": [total.tobytes()]}
        )

    for tile in iter_tiles():
        if tile["target"] != target:
            if target is not None:
                yield build_output_batch()
            target, total = tile["target"], np.zeros(tile["n_targets"])
        if tile["source"] in source_vectors:
            source_idx, target_idx, weight = (
                column.to_numpy()
                for column in deserialize_table(tile["parcel"]).columns
            )
            total += np.bincount(
                target_idx,
                weight * source_vectors[tile["source"]][source_idx],
                len(total),
            )
    if target is not None:
        yield build_output_batch()


def decode_nodes(partial_sums: pa.Table, value_cols: Sequence[str]) -> pa.Table:
    """Decode a partition's ``nodes`` and sum ``amounts`` by ``figure``; the inverse of :func:`encode_nodes`."""
    nodes = deserialize_table(partial_sums["nodes"].drop_null()[0].as_py())
    totals = np.zeros((len(value_cols), len(nodes)))
    for col_idx, vector in zip(
        partial_sums["figure"].to_pylist(), partial_sums["amounts"]
    ):
        totals[col_idx] += np.frombuffer(vector.as_py())
    return pa.table([*nodes.columns, *totals], [*nodes.column_names, *value_cols])
