"""Ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import null_to_zero, rank_key
from tastemill.operators.joins import lookup, row_hash
from tastemill.sources.scratch import materialize

# Salt buckets per group, used when Spark won't apply the group limit before the shuffle.
RANK_SALT_BUCKETS = 256
# Maximum sequence length that one row is exploded into without an intervening shuffle.
RUN_LENGTH = 65_536


def score_desc_order(score: str, tie_break: str) -> list[Column]:
    """Return the library's standard sort order: score descending at nine decimals, then id ascending."""
    return [rank_key(score).desc(), F.asc(tie_break)]


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``rank_col``.

    For small ``n``, Spark applies the group limit map-side. Above its threshold for that optimization,
    a first pass over salted groups applies the limit instead.
    """

    def take_top_n(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *by, F.pmod(row_hash(df), F.lit(RANK_SALT_BUCKETS)))
    return take_top_n(df, *by)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers within each group. ``order`` must have no ties.

    Uses a distributed sort. Only one summary row per partition is collected, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    with_ids = sorted_df.selectExpr(
        "*", "spark_partition_id() AS piece", "monotonically_increasing_id() AS stamp"
    )
    with_ids = materialize(with_ids, "sorted")
    partition_stats = sorted(
        with_ids.groupBy("piece").agg(F.min("stamp"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1].piece + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = rows_before - first_row_id
        rows_before += n_rows
    offset_expr = f"array({', '.join(f'{value}L' for value in offsets)})[piece]"
    numbered = with_ids.selectExpr(
        *df.columns, f"stamp + {offset_expr} AS {output_col}"
    )
    if not by:
        return numbered
    group_starts = numbered.groupBy(*by).agg(F.min(output_col).alias("group_start"))
    return lookup(numbered, group_starts, by, "inner").selectExpr(
        *df.columns, f"{output_col} - group_start AS {output_col}"
    )


def add_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    names: Sequence[str],
) -> DataFrame:
    """Replace the columns in ``names`` with their running sums within each group. ``order`` must have no ties.

    Rows are range-partitioned, so a large group spans many partitions. Running sums are computed within each
    partition, then offset by the group's totals from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("piece", F.spark_partition_id()),
        "sorted",
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*by, "piece").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    offsets = totals.select(
        *by,
        "piece",
        *(F.sum(name).over(preceding_window).alias(f"{name}_before") for name in names),
    )
    running_window = (
        Window.partitionBy(*by, "piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in names}
    )
    with_offsets = lookup(
        local_sums,
        materialize(offsets.dropna(), "carries"),
        [*by, "piece"],
        skewed_like=partitioned,
    )
    return with_offsets.withColumns(
        {name: F.col(name) + null_to_zero(f"{name}_before") for name in names}
    ).select(*df.columns)


def explode_range(df: DataFrame, stop: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer in ``[0, stop)``. Large ranges are split across tasks."""
    chunks = df.filter(f"{stop} > 0").selectExpr(
        "*",
        f"explode(sequence(0L, greatest({stop}, 1) - 1L, {RUN_LENGTH}L)) AS run_start",
    )
    return chunks.repartition(row_hash(chunks)).selectExpr(
        *df.columns,
        f"explode(sequence(run_start, least(run_start + {RUN_LENGTH}, {stop}) - 1)) AS {output_col}",
    )
