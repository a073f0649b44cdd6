"""Sparse matrix multiplication, partitioned into tiles of bounded size.

A self-join of ratings on movie would shuffle one row for every pair of users who rated that movie.
Instead, the left matrix is hash-partitioned by row into *blocks*, and each block receives one copy of the
right matrix's posting list for each of its keys. If that is too much data for one task, the block's lists
are hash-partitioned by column into *shards*. A (block, shard) pair is a *tile*. A tile contains every term
of its output cells, so its kernel can compute their final values and return only the top N per row.

When many blocks share the same keys, this replicates the right matrix many times, with all copies on disk at once.
A *sweep* avoids that: each matrix is shuffled once, and each task keeps one block in memory and streams the shards.

Both matrices have ``id`` and ``key`` columns and may have two additional join keys: the ``key_kind`` flag
distinguishes unrelated keys with the same value, and ``scope`` identifies independent products, numbered
from 0 and of roughly equal size. Other columns are passed through. No column may contain nulls.
Right entries may have a ``carried`` array (see ``operators.crowds``), whose length counts towards the tile size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill import kernels
from tastemill.functions.ratings import rank_key
from tastemill.kernels.product import Block, Columns, Tile
from tastemill.kernels.sweep import (
    LEFT,
    ROSTER,
    Combiner,
    pack_parcels,
    sweep,
    sweep_twice,
)
from tastemill.operators.joins import lookup, union_all
from tastemill.operators.ranking import top_n_per_group
from tastemill.session import (
    BLOCK_ENTRIES,
    HOT_GROUP_SIZE,
    SHARD_ENTRIES,
    core_count,
    shuffle_partitions,
)
from tastemill.sources.scratch import materialize

# Pickle the kernels by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(kernels)

# Minimum block size and maximum block count when splitting blocks further to use idle cores.
MIN_BLOCK_ENTRIES = 2_000
MAX_SMALL_BLOCKS = 64
# Maximum tasks per shuffle partition. Beyond this, each task processes several tiles sequentially.
TASKS_PER_PARTITION = 4
# Maximum number of partial top-N lists merged per row in a single step.
MERGE_FAN_IN = 256
# Sweep limits: maximum shards per task, and maximum scopes, since each scope adds a branch to the query plan.
SWEEP_SHARD_THRESHOLD = 48
SWEEP_SCOPE_LIMIT = 64
# Shuffling and sorting one replicated entry costs about as much as reading this many already shuffled entries.
READS_PER_COPY = 16
# Number of shuffles each matrix goes through before its posting lists are replicated.
PACKING_SHUFFLES = 3

LIST_SCHEMA = "id BIGINT, other_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"

Kernel = Callable[[Tile], Iterator[Columns]]


@dataclass(frozen=True)
class TileLayout:
    """Two matrices partitioned for multiplication, stored as rows of packed entries grouped by tile."""

    rows: DataFrame
    max_shards: int

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to each tile and return all output rows."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in kernel(Tile(pa.Table.from_batches(batches))):
                yield pa.record_batch(columns).cast(arrow_schema)

        return self.rows.groupBy("block", "shard").applyInArrow(process_tile, schema)

    def best_rows(self, kernel: Kernel, n: int) -> DataFrame:
        """Return each matrix row's top ``n`` columns as exploded rows, given a per-tile top-N kernel."""
        ranked_df = unpack_lists(self.apply(kernel, LIST_SCHEMA))
        return (
            ranked_df
            if self.max_shards == 1
            else keep_top_n(ranked_df, n, self.max_shards)
        )


@dataclass(frozen=True)
class SweepLayout(TileLayout):
    """A layout in which each task processes tiles sequentially and combines their results.

    ``max_shards`` is the maximum number of tasks that process any one matrix row.
    """

    fold: Combiner
    schemas: list[pa.Schema]

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        combiner = self.fold
        schemas = self.schemas

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in sweep(batches, schemas, kernel, combiner):
                yield pa.record_batch(columns).cast(arrow_schema)

        return self.rows.mapInArrow(process_partition, schema)


def unpack_lists(lists: DataFrame) -> DataFrame:
    """Explode parallel arrays, such as ``other_ids`` and ``scores``, into ``id, place, other_id, score`` rows."""
    array_cols = [name for name in lists.columns if name not in ("id", "other_ids")]
    exploded_df = lists.selectExpr(
        "id", *array_cols, "posexplode(other_ids) AS (index, other_id)"
    )
    return exploded_df.selectExpr(
        "id",
        "index + 1 AS place",
        "other_id",
        *(f"{name}[index] AS {name[:-1]}" for name in array_cols),
    )


def pack_lists(df: DataFrame) -> DataFrame:
    """Collect ranked rows into parallel arrays per ``id``. Inverse of :func:`unpack_lists`."""
    value_cols = [name for name in df.columns if name not in ("id", "place")]
    lists_df = df.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", *value_cols))).alias("entries")
    )
    return lists_df.selectExpr(
        "id", *(f"entries.{name} AS {name}s" for name in value_cols)
    )


def keep_top_n(
    df: DataFrame,
    n: int,
    n_sources: int = 1,
    sort_key: Callable[[str], Column] = rank_key,
) -> DataFrame:
    """Return the top ``n`` rows per id, with their rank in ``place``.

    ``df`` contains ``id, other_id, score`` rows from up to ``n_sources`` partial lists per id.
    """
    order_by = [sort_key("score").desc(), "other_id"]
    while n_sources > MERGE_FAN_IN:
        n_sources = math.ceil(n_sources / MERGE_FAN_IN)
        salted_df = df.withColumn("lane", F.expr(f"pmod(hash(other_id), {n_sources})"))
        df = top_n_per_group(salted_df, ["id", "lane"], order_by, n, "place").drop(
            "lane"
        )
    return top_n_per_group(df, ["id"], order_by, n, "place")


def partition_into_tiles(
    left: DataFrame,
    right: DataFrame,
    *,
    roster: DataFrame | None = None,
    roster_entries: int = 0,
    at_most: int | None = None,
    n_scopes: int = 1,
    shard_by: str = "xxhash64(id)",
    fold: Combiner | None = None,
) -> TileLayout:
    """Partition ``left`` and ``right`` into tiles for multiplication over their keys.

    ``roster`` is optional row metadata, with one record per ``id`` (and ``scope``, if present) of the left matrix.
    Each record is replicated to every shard of its row's block, even those where the row has no terms. If the
    records contain arrays, ``roster_entries`` is an upper bound on their total length.

    ``at_most`` is a known upper bound on the entry count of each matrix; if it is small, counting is skipped.
    Each matrix column is assigned to shard ``shard_by`` modulo the number of shards.

    If ``fold`` is given to combine a row's per-shard results, a sweep is used when it moves less data. A sweep scans
    the matrices once per scope, so matrices with scopes should be materialized.
    """
    spark = left.sparkSession
    can_sweep = (
        fold is not None
        and fold.per_row <= SHARD_ENTRIES.of(spark)
        and n_scopes <= SWEEP_SCOPE_LIMIT
    )
    # Without a sweep, a scope is often a single tile, so its two matrices combined should not exceed a sweep block.
    unsharded_limit = SHARD_ENTRIES.of(spark) * (
        max(n_scopes // 4, 1) if can_sweep else n_scopes
    )
    is_bounded = (
        at_most is not None
        and at_most <= unsharded_limit
        and "carried" not in right.columns
    )
    left = _normalize_matrix_schema(left)
    right = _normalize_matrix_schema(right)
    scope_stats = (
        [Row(n_left=at_most, n_right=at_most)]
        if is_bounded
        else _collect_scope_stats(left, right, roster)
    )
    n_left = sum(stats.n_left for stats in scope_stats)
    n_right = sum(stats.n_right for stats in scope_stats)
    is_small = n_right <= unsharded_limit and n_left <= 2 * unsharded_limit
    n_blocks = max(
        min(core_count(spark), n_left // MIN_BLOCK_ENTRIES, MAX_SMALL_BLOCKS),
        (roster_entries + n_left) // SHARD_ENTRIES.of(spark) + 1,
        1 if is_small else n_left // BLOCK_ENTRIES.of(spark) + 1,
    )
    blocks_per_scope = math.ceil(n_blocks / n_scopes)

    if can_sweep and not is_small:
        scope_stats = [stats for stats in scope_stats if stats.n_rows] or scope_stats[
            :1
        ]
        grids = {
            stats.scope: _SweepGrid.of(spark, stats, n_scopes, fold, roster_entries)
            for stats in scope_stats
        }
        sweep_cost = (
            sum(grids[stats.scope].n_blocks * stats.n_right for stats in scope_stats)
            / READS_PER_COPY
        )
        packing_cost = PACKING_SHUFFLES * (n_left + n_right)
        if (
            sweep_cost <= packing_cost
            or sweep_cost
            <= packing_cost
            + _estimate_replicated_entries(left, right, blocks_per_scope)
        ):
            return _build_sweep_layout(left, right, roster, grids, shard_by, fold)

    block_col = F.expr(
        f"scope * {blocks_per_scope} + pmod(hash(bigint(id)), {blocks_per_scope}) AS block"
    )
    left = left.select("*", block_col)
    roster = left.select("id").limit(0) if roster is None else roster
    roster_cols = [
        F.col(name).alias(f"roster_{name}")
        for name in roster.columns
        if name != "scope"
    ]
    roster = _ensure_scope_column(roster).select("scope", block_col, *roster_cols)
    if is_small:
        return _build_unsharded_layout(left, right, roster, n_scopes, blocks_per_scope)
    return _sharded(left, right, roster, blocks_per_scope, shard_by)


def chain_products(
    left_matrices: tuple[DataFrame, DataFrame],
    right: DataFrame,
    first_kernel: Callable[[Block, Iterator[Tile]], pa.Table],
    second_kernel: Callable[[Block, Iterator[Tile]], Iterator[Columns]],
    schema: str,
    *,
    census: Row,
    n_values: int,
) -> DataFrame:
    """Compute two products with the same row ids and right matrix, using the first's output as the second's roster.

    Each task holds a block of both left matrices and reads all shards twice, so the intermediate result is never
    written or shuffled. ``census`` provides the counts ``n_rows``, ``n_left`` and ``n_right``, and ``n_values`` is
    an upper bound on the additional values held across all tasks.
    """
    input_dfs = [
        _normalize_matrix_schema(df).drop("scope") for df in (*left_matrices, right)
    ]
    schemas = [to_arrow_schema(df.schema) for df in input_dfs]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    grid = replace(
        _SweepGrid.of(right.sparkSession, census, 1, Combiner(), n_values), n_bands=1
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in sweep_twice(batches, schemas, first_kernel, second_kernel):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return _cross_join_partitions(
        *input_dfs, 0, grid, "xxhash64(id)", n_laps=2
    ).mapInArrow(process_partition, schema)


def _right_load_sql(right: DataFrame) -> str:
    """Return the SQL expression for a right entry's contribution to ``n_right``."""
    return (
        "1 + size(carried) AS n_right" if "carried" in right.columns else "1 AS n_right"
    )


def _collect_scope_stats(
    left: DataFrame, right: DataFrame, roster: DataFrame | None
) -> list[Row]:
    """Collect the entry counts ``n_left`` and ``n_right`` and the approximate left row count ``n_rows`` per ``scope``."""
    input_dfs = [
        left.selectExpr("scope", "id", "1 AS n_left"),
        right.selectExpr("scope", _right_load_sql(right)),
    ]
    if roster is not None:
        input_dfs.append(_ensure_scope_column(roster).select("scope", "id"))
    agg_exprs = (
        "sum(n_left) AS n_left",
        "sum(n_right) AS n_right",
        "approx_count_distinct(id) AS n_rows",
    )
    return (
        union_all(input_dfs)
        .groupBy("scope")
        .agg(*map(F.expr, agg_exprs))
        .fillna(0)
        .collect()
    )


def _keys(matrix: DataFrame) -> list[str]:
    return [name for name in ("scope", "key_kind", "key") if name in matrix.columns]


def _estimate_replicated_entries(
    left: DataFrame, right: DataFrame, n_blocks: int
) -> float:
    """Return an upper bound on the right entries shuffled when replicating posting lists across ``n_blocks`` blocks."""
    join_keys = _keys(left)
    combined_df = union_all(
        [
            left.selectExpr(*join_keys, "1 AS n_left"),
            right.selectExpr(*join_keys, _right_load_sql(right)),
        ]
    )
    counts_df = combined_df.groupBy(*join_keys).agg(
        F.expr(f"least(count(n_left), {n_blocks}) * double(sum(n_right)) AS n_copies")
    )
    return counts_df.agg(F.sum("n_copies")).first()[0] or 0.0


def _ensure_scope_column(df: DataFrame) -> DataFrame:
    return df if "scope" in df.columns else df.withColumn("scope", F.lit(0))


def _normalize_matrix_schema(matrix: DataFrame) -> DataFrame:
    """Add ``scope`` if missing, and cast ids and keys to BIGINT so that equal values hash identically."""
    other_cols = [name for name in matrix.columns if name not in ("id", "key", "scope")]
    return _ensure_scope_column(matrix).selectExpr(
        "bigint(id) AS id", "bigint(key) AS key", "scope", *other_cols
    )


def _pack_entries(entries: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Collect each group's entries into parallel arrays. Group sizes are bounded by the block and shard sizes."""
    value_cols = [name for name in entries.columns if name not in by]
    return entries.groupBy(*by).agg(
        *(F.expr(f"collect_list({name}) AS {prefix}{name}") for name in value_cols)
    )


def _build_unsharded_layout(
    left: DataFrame,
    right: DataFrame,
    roster: DataFrame,
    n_scopes: int,
    blocks_per_scope: int,
) -> TileLayout:
    """Build the layout for matrices that fit in one shard, replicating the whole right matrix to every block."""
    bucketed_df = right.selectExpr(
        "*", f"pmod(hash(id), {core_count(right.sparkSession)}) AS piece"
    )
    replicated_df = _pack_entries(bucketed_df, ["scope", "piece"], "right_").selectExpr(
        "* EXCEPT (piece)",
        f"explode(sequence(scope * {blocks_per_scope}, (scope + 1) * {blocks_per_scope} - 1)) AS block",
    )
    tiles_df = union_all(
        [_pack_entries(left, ["scope", "block"], "left_"), replicated_df, roster]
    )
    return TileLayout(
        tiles_df.selectExpr("*", "0 AS shard", "1 AS n_shards").repartitionById(
            n_scopes * blocks_per_scope, "block"
        ),
        1,
    )


@dataclass(frozen=True)
class _SweepGrid:
    """Partition counts for one scope of a sweep. A *band* is the group of shards streamed by one task."""

    n_blocks: int
    n_shards: int
    n_bands: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        scope: Row,
        n_scopes: int,
        fold: Combiner,
        roster_entries: int,
    ) -> Self:
        """Size the grid so that a block and a shard each use half of a task's entry budget.

        Each additional value (row metadata or combiner state) counts as half an entry.
        """
        half_budget = max(SHARD_ENTRIES.of(spark) // 2, 1)
        n_cores = math.ceil(core_count(spark) / n_scopes)
        n_values = (
            roster_entries / n_scopes
            + scope.n_rows * fold.per_row
            + scope.n_left * fold.per_entry
        )
        parallelism = max(
            min(n_cores, scope.n_left // MIN_BLOCK_ENTRIES, READS_PER_COPY), 1
        )
        n_blocks = (
            math.ceil((scope.n_left + n_values / 2) / half_budget / parallelism)
            * parallelism
        )
        n_blocks = max(min(n_blocks, scope.n_rows), 1)
        n_shards = scope.n_right // half_budget + 1
        return cls(
            n_blocks,
            n_shards,
            min(
                max(math.ceil(n_shards / SWEEP_SHARD_THRESHOLD), n_cores // n_blocks),
                n_shards,
            ),
        )


def _build_sweep_layout(
    left: DataFrame,
    right: DataFrame,
    roster: DataFrame | None,
    grids: dict[int, _SweepGrid],
    shard_by: str,
    fold: Combiner,
) -> SweepLayout:
    """Build a layout that avoids replication by having every block's tasks read the same shuffled shards."""
    input_dfs = [
        left,
        (
            left.select("id", "scope").limit(0)
            if roster is None
            else _ensure_scope_column(roster)
        ),
        right,
    ]
    schemas = [to_arrow_schema(df.drop("scope").schema) for df in input_dfs]
    scope_dfs = (
        _cross_join_partitions(
            *(df.where(f"scope = {scope}").drop("scope") for df in input_dfs),
            scope,
            grid,
            shard_by,
        )
        for scope, grid in grids.items()
    )
    return SweepLayout(
        union_all(scope_dfs),
        max(grid.n_bands for grid in grids.values()),
        fold,
        schemas,
    )


def _cross_join_partitions(
    left: DataFrame,
    roster: DataFrame,
    right: DataFrame,
    scope: int,
    grid: _SweepGrid,
    shard_by: str,
    n_laps: int = 1,
) -> DataFrame:
    """Build the input to ``kernels.sweep``: one partition per (block, band), holding each of their serialized batches once.

    A Cartesian join pairs the partitions without another shuffle. Within a pair, the band's first row joins to every
    block row, and its other rows join only to the block's single placeholder row. Each shard also has a placeholder
    row so that empty shards are not dropped. A single band can be read in ``n_laps`` passes that reuse one shuffle.
    """

    def serialize_batches(
        df: DataFrame, partition_expr: str, n_partitions: int
    ) -> DataFrame:
        bucketed_df = df.selectExpr(
            "*", f"int(pmod({partition_expr}, {n_partitions})) AS part"
        )
        # Compress each batch: Spark copies it several times before the kernel, which costs more than decompressing it.
        return bucketed_df.mapInArrow(
            partial(pack_parcels, compression="zstd"), "part INT, parcel BINARY"
        )

    def repartition_with_placeholders(n_partitions: int, *dfs: DataFrame) -> DataFrame:
        placeholders_df = left.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
            "int(id) AS part"
        )
        return union_all([*dfs, placeholders_df]).repartitionById(n_partitions, "part")

    block_inputs = (
        serialize_batches(df, "xxhash64(bigint(id), 1)", grid.n_blocks).withColumn(
            "side", F.lit(side)
        )
        for side, df in ((LEFT, left), (ROSTER, roster))
    )
    blocks_df = repartition_with_placeholders(grid.n_blocks, *block_inputs).selectExpr(
        "side", "parcel AS held"
    )
    bands_df = repartition_with_placeholders(
        grid.n_shards, serialize_batches(right, shard_by, grid.n_shards)
    ).coalesce(grid.n_bands)
    pass_dfs = [
        bands_df.withColumn("lap", F.lit(pass_index)) for pass_index in range(n_laps)
    ]
    bands_df = pass_dfs[0] if n_laps == 1 else union_all(pass_dfs).coalesce(1)
    bands_df = bands_df.selectExpr(
        "lap",
        "part AS shard",
        "parcel",
        f"monotonically_increasing_id() % {2**33} = 0 AS opens",
    )
    joined_df = bands_df.hint("shuffle_replicate_nl").join(
        blocks_df, F.expr("opens OR held IS NULL"), "cross"
    )
    shard_exprs = f"{scope} AS scope", "shard", f"{grid.n_shards} AS n_shards"
    return joined_df.selectExpr(
        *shard_exprs,
        "lap",
        "opens",
        "side",
        "held",
        "if(held IS NULL, parcel, NULL) AS passing",
    )


def _sharded(
    left: DataFrame,
    right: DataFrame,
    roster: DataFrame,
    blocks_per_scope: int,
    shard_by: str,
) -> TileLayout:
    """Build the general layout, in which each block receives the posting lists for its keys, sharded as needed."""
    spark = left.sparkSession
    join_keys = _keys(left)
    blocks_df = materialize(
        _pack_entries(left, [*join_keys, "block"], "left_"), "blocks"
    )
    key_counts_df = _count_entries_per_key(blocks_df, right, join_keys)
    shard_counts_df = _compute_shard_counts(blocks_df, key_counts_df, join_keys)
    blocks_by_shard_count = dict(
        shard_counts_df.groupBy("n_shards").count().collect()
    ) or {1: 1}

    shard_entries_df = right.withColumn(
        "n_shards", F.explode(F.lit(sorted(blocks_by_shard_count)))
    )
    shard_entries_df = shard_entries_df.selectExpr(
        "*", f"int(pmod({shard_by}, n_shards)) AS shard"
    )
    shards_df = _pack_entries(
        shard_entries_df, [*join_keys, "n_shards", "shard"], "right_"
    )
    joined_df = _meet(
        lookup(blocks_df, shard_counts_df, "block"),
        shards_df,
        key_counts_df,
        join_keys,
        blocks_per_scope,
    )

    roster = lookup(roster, shard_counts_df, "block").fillna({"n_shards": 1})
    roster = roster.selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
    tiles_df = union_all([joined_df, roster])
    n_tiles = sum(n_shards * count for n_shards, count in blocks_by_shard_count.items())
    n_tasks = min(
        n_tiles, TASKS_PER_PARTITION * max(shuffle_partitions(spark), core_count(spark))
    )
    return TileLayout(
        tiles_df.repartition(n_tasks, "block", "shard"), max(blocks_by_shard_count)
    )


def _meet(
    blocks_df: DataFrame,
    shards_df: DataFrame,
    key_counts_df: DataFrame,
    join_keys: list[str],
    n_blocks: int,
) -> DataFrame:
    """Join each block's posting list to each shard's posting list for the same key.

    Hot keys are salted on both sides to spread them over a ``lanes`` x ``lanes`` grid of reducers and avoid skew.
    """
    hot_key_threshold = HOT_GROUP_SIZE.of(blocks_df.sparkSession)
    salt_counts_df = key_counts_df.selectExpr(
        *join_keys,
        f"int(ceil(greatest(n_left, n_right) / {hot_key_threshold})) AS lanes",
    )
    salt_counts_df = materialize(salt_counts_df.where("lanes > 1"), "lanes")
    left = lookup(blocks_df, salt_counts_df, join_keys).selectExpr(
        "* EXCEPT (lanes)",
        f"block % {n_blocks} % coalesce(lanes, 1) AS block_lane",
        "explode(sequence(0, least(coalesce(lanes, 1), n_shards) - 1)) AS shard_lane",
    )
    right = lookup(shards_df, salt_counts_df, join_keys).selectExpr(
        "* EXCEPT (lanes)",
        "shard % coalesce(lanes, 1) AS shard_lane",
        f"explode(sequence(0, least(coalesce(lanes, 1), {n_blocks}) - 1)) AS block_lane",
    )
    joined_df = left.join(
        right.hint("merge"), [*join_keys, "n_shards", "block_lane", "shard_lane"]
    )
    return joined_df.drop("block_lane", "shard_lane")


def _count_entries_per_key(
    blocks_df: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the entry counts ``n_left`` and ``n_right`` for each join key."""
    combined_df = union_all(
        [
            blocks_df.selectExpr(*join_keys, "size(left_id) AS n_left"),
            right.selectExpr(*join_keys, _right_load_sql(right)),
        ]
    )
    key_counts_df = combined_df.groupBy(*join_keys).agg(
        F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right")
    )
    return materialize(key_counts_df, "degrees")


def _compute_shard_counts(
    blocks_df: DataFrame, key_counts_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Compute ``n_shards`` per block, rounded up to a power of two so the right matrix is packed for only a few counts."""
    loads_df = (
        lookup(blocks_df.select(*join_keys, "block"), key_counts_df, join_keys)
        .groupBy("block")
        .agg(F.expr("sum(n_right) AS load"))
    )
    min_shards_sql = f"greatest(load / {SHARD_ENTRIES.of(blocks_df.sparkSession)}, 1)"
    return materialize(
        loads_df.selectExpr(
            "block", f"shiftleft(1, int(ceil(log2({min_shards_sql})))) AS n_shards"
        ),
        "grid",
    )
