"""SimHash near-duplicate detection, using a segment-popcount embedding for candidate search.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by one, so
the Manhattan distance between two embedded points is a lower bound on the Hamming distance of their fingerprints.

The range join uses several grids of unit cells, since a cell in a single 32-dimensional grid has too many neighbours.
Axes are assigned round-robin to groups, and each grid ignores ``max_distance`` groups. Two points within range differ
in at most that many groups, so they share a cell in some grid. Pairs in the same cell are filtered by the Manhattan
bound, then verified by exact Hamming distance.

Identical fingerprints are deduplicated to one point. Oversized cells are split into tiles, and each task returns only
a spanning forest of the edges it finds, so no near-duplicate group is ever written out as all of its pairs.
"""

from __future__ import annotations

from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemill.llm.batches import map_rows
from tastemill.llm.bloom import BloomFilter
from tastemill.llm.columns import content_hash, lowest_id_first, row_key, text_or_empty
from tastemill.operators.graph import connected_components
from tastemill.operators.joins import lookup
from tastemill.session import Setting, shuffle_partitions
from tastemill.sources.scratch import materialize

SEED = 42
N_SEGMENTS = 32
# Probability that two random two-bit segments have the same popcount.
SEGMENT_COLLISION_PROBABILITY = 3 / 8
# Cost of shuffling a point to one more grid, expressed as a number of in-task comparisons.
COMPARISONS_PER_ROW = 50
# Target points per block when splitting an oversized cell. A tile holds two blocks.
BLOCK_POINTS = Setting("spark.tastemill.blockPoints", 1_000)
# Target points per bucket. A bucket batches many tiles into one comparison call.
BUCKET_POINTS = 20_000
# Number of shingle hashes unpacked into bits at a time.
VOTE_ROWS = 65_536

_LOW_BITS_MASK = 0x5555_5555_5555_5555


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in more than half of its XXH64 shingle hashes.

    Text shorter than ``shingle_words`` is treated as a single shingle. Text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_ROWS):
        bits = np.unpackbits(hashes[start : start + VOTE_ROWS].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``component_size`` for each row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the lowest id
    in the component, and is null only if all its ids are null. Null and empty texts have fingerprint 0; like duplicate
    rows, they are matched normally. Other columns are ignored, and empty input returns no rows.
    """
    labelled = _with_components(
        _compute_fingerprints(docs.select("doc_id", "text"), shingle_words),
        max_distance,
    )
    components = labelled.groupBy("label").agg(
        F.expr("min(doc_id) AS component_id"), F.expr("count(*) component_size")
    )
    joined = lookup(labelled, materialize(components, "components"), "label")
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per component of :func:`find_simhash_duplicates`, with all columns unchanged.

    The row with the lowest id is kept; null ids sort last, and hashes break ties. A Bloom filter lets rows in
    singleton components skip the shuffle.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("identity"), "text")
    labelled = _with_components(
        _compute_fingerprints(keyed_docs, shingle_words), max_distance
    )
    components = labelled.groupBy("label").agg(
        F.min_by("identity", lowest_id_first("identity")).alias("keeper"),
        F.count("*").alias("n_rows"),
    )
    duplicate_groups = materialize(components.filter("n_rows > 1"), "components")
    member_keys = materialize(
        lookup(labelled, duplicate_groups.select("label"), "label", "semi").select(
            "identity"
        ),
        "rivals",
    )

    rows = docs.select(F.struct("*").alias("row"), row_key().alias("identity"))
    candidates, singletons = BloomFilter.of_all(
        member_keys, F.xxhash64("identity")
    ).split(rows, F.xxhash64("identity"))
    with_tie_break = candidates.withColumn("tie_break", content_hash(F.col("row")))
    deduplicated = with_tie_break.groupBy("identity").agg(
        F.min_by("row", "tie_break").alias("row")
    )
    keys_to_drop = member_keys.distinct().join(
        duplicate_groups.selectExpr("keeper AS identity"), "identity", "anti"
    )
    return singletons.select("row.*").union(
        deduplicated.join(keys_to_drop, "identity", "anti").select("row.*")
    )


def find_hamming_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node, peer`` edges between distinct fingerprints, with the same connectivity as all in-range pairs."""
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must lie from 0 to {N_SEGMENTS - 1}")
    spark = points.sparkSession
    n_points = points.count()
    masks = grid_masks(n_points, max_distance)
    cells = points.select(
        "fingerprint",
        embed(F.col("fingerprint")).alias("counts"),
        F.posexplode(F.lit(masks)),
    )
    cells = cells.selectExpr(
        "fingerprint", "counts", "xxhash64(pos, counts & col) AS cell"
    )

    n_blocks = F.ceil(F.count("*") / BLOCK_POINTS.of(spark)).alias("n_blocks")
    oversized_cells = materialize(
        cells.groupBy("cell").agg(n_blocks).filter("n_blocks > 1"), "crowded_cells"
    )
    with_block_counts = lookup(cells, oversized_cells, "cell").fillna(1, ["n_blocks"])
    block_pairs = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), n_blocks) AS own",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    tiles = block_pairs.filter("own != other OR n_blocks = 1").selectExpr(
        "fingerprint",
        "counts",
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
    )

    n_block_copies = (
        oversized_cells.selectExpr("sum(n_blocks * n_blocks)").first()[0] or 0
    )
    estimated_rows = n_points * len(masks) + n_block_copies * BLOCK_POINTS.of(spark)
    bucket = F.pmod(
        "tile",
        F.lit(max(estimated_rows // BUCKET_POINTS, 8 * shuffle_partitions(spark))),
    ).alias("bucket")
    return tiles.groupBy(bucket).applyInArrow(
        lambda table: _find_edges_in_tiles(table, max_distance),
        "node BIGINT, peer BIGINT",
    )


def embed(bits: Column) -> Column:
    """Replace each two-bit segment with its unary-encoded popcount: 00, 01 or 11.

    With unary encoding, the Manhattan distance between two points equals the Hamming distance of their encodings.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bitmask of each grid's axes. More groups produce more and finer grids, but the same matches."""

    def estimate_cost(n_groups: int) -> float:
        n_axes = N_SEGMENTS * (1 - max_distance / n_groups)
        return comb(n_groups, max_distance) * (
            COMPARISONS_PER_ROW + n_points * SEGMENT_COLLISION_PROBABILITY**n_axes / 2
        )

    n_groups = min(
        range(min(max_distance + 2, N_SEGMENTS), N_SEGMENTS + 1), key=estimate_cost
    )
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, N_SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with its ``fingerprint`` and materialize the result."""

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        ]

    fingerprints = map_rows(
        docs,
        [text_or_empty().cast("binary")],
        fingerprint_batch,
        "fingerprint BIGINT",
        docs.drop("text").columns,
    )
    return materialize(fingerprints, "fingerprints")


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected-component ``label`` to ``fingerprints`` and materialize the result."""
    edges = find_hamming_edges(
        materialize(fingerprints.select("fingerprint").distinct(), "points"),
        max_distance,
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, node, peer, peer, node) AS (node, peer)"
    ).distinct()
    labels = materialize(
        connected_components(symmetric_edges).toDF("fingerprint", "label"), "labels"
    )
    labelled = lookup(fingerprints, labels, "fingerprint").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    return materialize(labelled, "labelled")


def _find_edges_in_tiles(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare all pairs within each tile, vectorized by row offset, and return a spanning forest of the matches."""
    table = table.sort_by("tile")
    tile_ids = table["tile"].to_numpy()
    popcounts = table["counts"].to_numpy().view(np.uint64)
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    max_offsets = (
        np.searchsorted(tile_ids, tile_ids, side="right") - np.arange(len(tile_ids)) - 1
    )
    active, edges = np.arange(len(tile_ids)), []
    for offset in count(1):
        active = active[max_offsets[active] >= offset]
        candidates = active[
            np.bitwise_count(popcounts[active] ^ popcounts[active + offset])
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        edges.append(
            np.stack([fingerprints[verified], fingerprints[verified + offset]])
        )
        if not len(active):
            return _spanning_forest(np.concatenate(edges, axis=1).view(np.int64))


def _spanning_forest(edges: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edge_roots := roots[endpoints]).size and (
        edge_roots[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "peer": nodes[roots[is_non_root]]})
