"""Tiled layout of a large graph's link matrix for shuffle-free matrix-vector multiplication.

Joining on link sources and grouping by link targets would shuffle a partial sum for nearly every link at every
step. Instead, nodes are hash-partitioned into bounded-size *ranges* and indexed within them. The links between two
ranges form a *tile*, and tiles are written once, ordered by target. In each step, a task holds the vector values for a
bounded *band* of ranges in memory and streams the band's tiles. It writes one value per node in its target ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.links import arrivals, decode_nodes, encode_edges, encode_nodes
from tastemill.kernels.sweep import pack_parcels
from tastemill.operators.joins import union_all
from tastemill.session import BLOCK_ENTRIES, SHARD_ENTRIES, core_count
from tastemill.sources.scratch import materialize

# To use idle cores, nodes are split into more ranges than the size limit requires, up to this many.
MAX_SMALL_RANGES = 16


class TiledLinkMatrix:
    """Tiled link matrix for ``linear.solve``. ``nodes`` must have one row per node and no nulls in ``key``."""

    def __init__(
        self, nodes: DataFrame, links: DataFrame, key: Sequence[str], n_links: int
    ):
        spark = nodes.sparkSession
        n_nodes = nodes.count()
        types = dict(nodes.dtypes)
        block_limit = BLOCK_ENTRIES.of(spark)
        min_ranges = min(core_count(spark), MAX_SMALL_RANGES)
        self._key = list(key)
        self._key_schema = ", ".join(f"{name} {types[name]}" for name in key)
        self._n_ranges = n_ranges = math.ceil(
            max(n_nodes / block_limit, math.sqrt(n_links / block_limit), min_ranges)
        )
        # As in a sweep, a value counts as half an entry.
        self._n_bands = n_bands = min(
            n_nodes // (2 * SHARD_ENTRIES.of(spark)) + 1, n_ranges
        )

        key_casts = (
            f"CAST({prefix}{name} AS {types[name]}) AS {prefix}{name}"
            for prefix in ("", "to_")
            for name in key
        )
        typed_links = links.selectExpr(
            *key_casts, "coalesce(double(weight), 0D) AS weight"
        )
        links_with_part = typed_links.selectExpr(
            "*", f"{self._range_of('to_')} * {n_ranges} + {self._range_of()} AS part"
        )
        packed_links = links_with_part.mapInArrow(
            partial(pack_parcels, compression="zstd"), "part INT, parcel BINARY"
        )
        ranges = self._dense(nodes, [])
        explode_ranges = f"explode(sequence(0, {n_ranges - 1}))"
        tile_inputs = [
            packed_links.selectExpr(
                f"part % {n_ranges} AS source",
                f"int(part DIV {n_ranges}) AS target",
                "parcel",
            ),
            ranges.selectExpr("part AS source", f"{explode_ranges} AS target", "nodes"),
            ranges.selectExpr(
                f"{explode_ranges} AS source", "part AS target", "nodes AS to_nodes"
            ),
        ]
        strips = union_all(tile_inputs).selectExpr(
            "*", f"source % {n_bands} * {n_ranges} + target AS strip"
        )
        by_tile = strips.repartitionById(n_bands * n_ranges, "strip").groupBy(
            "strip", "source"
        )
        schema = "source INT, target INT, parcel BINARY, n_targets INT"
        tiles = by_tile.applyInArrow(lambda tile: encode_edges(tile, key), schema)
        self._tiles = materialize(
            tiles.selectExpr("*", f"source % {n_bands} AS band"),
            "link_tiles",
            large_rows=True,
        )

    def with_steps(self, state: DataFrame, step_cols: Sequence[str]) -> DataFrame:
        """Materialize ``state`` with ``step_cols[1:]`` added, each the link matrix times the previous column."""
        value_cols = ["value", *step_cols]
        encoded_state = self._dense(state, value_cols[:2])
        vectors = [encoded_state.selectExpr("part", "nodes", "value AS amounts")]
        vectors.append(encoded_state.selectExpr("part", f"{step_cols[0]} AS amounts"))
        for _ in step_cols[1:]:
            joined = union_all(
                self._meet(vectors[-1], band) for band in range(self._n_bands)
            )
            vectors.append(
                materialize(
                    joined.mapInArrow(arrivals, "part INT, amounts BINARY"),
                    "step",
                    large_rows=True,
                )
            )
        partial_sums = union_all(
            vector.withColumn("figure", F.lit(i)) for i, vector in enumerate(vectors)
        )
        by_range = partial_sums.repartitionById(self._n_ranges, "part").groupBy("part")
        schema = self._key_schema + "".join(f", {name} DOUBLE" for name in value_cols)
        return materialize(
            by_range.applyInArrow(lambda rows: decode_nodes(rows, value_cols), schema),
            "cycle",
        )

    def _range_of(self, prefix: str = "") -> str:
        return f"int(pmod(xxhash64({', '.join(prefix + name for name in self._key)}), {self._n_ranges}))"

    def _dense(self, nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Materialize one row per range, with its id ``part`` and its encoded ``nodes`` and ``value_cols``."""
        key = self._key
        schema = "part INT, nodes BINARY" + "".join(
            f", {name} BINARY" for name in value_cols
        )
        partitioned = nodes.selectExpr(
            *key, *value_cols, f"{self._range_of()} AS part"
        ).repartitionById(self._n_ranges, "part")
        ranges = partitioned.groupBy("part").applyInArrow(
            lambda rows: encode_nodes(rows, key, value_cols), schema
        )
        return materialize(ranges, "ranges", large_rows=True)

    def _meet(self, vector: DataFrame, band: int) -> DataFrame:
        """Join a band's tiles with ``vector`` to build the input for ``arrivals``.

        Only the first tile in each task joins all of the band's vector rows. The others join just a placeholder row.
        """
        placeholder = vector.sparkSession.range(0, 1, 1, 1).selectExpr(
            "int(id) AS part"
        )
        band_vector = union_all(
            [vector.filter(f"part % {self._n_bands} = {band}"), placeholder]
        ).coalesce(1)
        is_first_expr = f"monotonically_increasing_id() % {2**33} = 0 AS opens"
        # Every task reads the band's vector, so cap the number of tasks at the core count.
        tiles = self._tiles.filter(f"band = {band}").coalesce(
            core_count(vector.sparkSession)
        )
        tiles = tiles.selectExpr("* EXCEPT (band)", is_first_expr)
        joined = tiles.hint("shuffle_replicate_nl").join(
            band_vector, F.expr("opens OR amounts IS NULL"), "cross"
        )
        return joined.withColumn("parcel", F.expr("if(amounts IS NULL, parcel, NULL)"))
