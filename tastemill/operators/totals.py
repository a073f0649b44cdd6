"""Per-user sums that depend on movie vectors, and per-movie sums that depend on user vectors.

Joining on one id and grouping by the other would shuffle a row of partial sums for nearly every rating, because each
group's ratings are spread across all tasks. Tiling co-locates a group's ratings and sends the vectors to them instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.sweep import SumCombiner
from tastemill.kernels.totals import Terms, row_totals
from tastemill.operators.joins import lookup
from tastemill.operators.search import SizeBounds
from tastemill.operators.tiles import partition_into_tiles
from tastemill.session import BLOCK_ENTRIES
from tastemill.sources.scratch import materialize


class SparseRows:
    """A sparse matrix of up to ``n_entries`` non-null ``id, key, value`` entries, with up to ``max_row_length`` per id."""

    def __init__(self, entries: DataFrame, n_entries: int, max_row_length: int):
        self._whole = entries
        self._pieces = None
        self._n_entries = n_entries
        if max_row_length > (block_size := BLOCK_ENTRIES.of(entries.sparkSession)):
            chunk_counts_df = entries.groupBy("id").agg(
                F.expr(f"ceil(count(*) / {block_size}) AS n_pieces")
            )
            long_rows_df = materialize(
                chunk_counts_df.filter("n_pieces > 1"), "long_rows"
            )
            chunks_df = lookup(entries, long_rows_df, "id", "inner").selectExpr(
                "xxhash64(id, pmod(hash(key), n_pieces)) AS id",
                "id AS owner",
                "key",
                "value",
            )
            self._whole = lookup(entries, long_rows_df, "id", "anti")
            self._pieces = materialize(chunks_df, "pieces")

    def totals(self, vectors_df: DataFrame, terms: Terms, n_totals: int) -> DataFrame:
        """Sum ``terms`` into ``total_0, ...`` for each ``id`` with at least one key in ``vectors_df``.

        The first column of ``vectors_df`` must hold unique keys from the entries. Each other column is one dimension.
        """
        axis_cols = [f"axis_{axis}" for axis in range(len(vectors_df.columns) - 1)]
        total_cols = [f"total_{index}" for index in range(n_totals)]
        right = vectors_df.toDF("key", *axis_cols).withColumn("id", F.col("key"))
        schema = "id BIGINT, n_terms BIGINT, " + ", ".join(
            f"{name} DOUBLE" for name in total_cols
        )

        def sum_terms(entries: DataFrame) -> DataFrame:
            layout = partition_into_tiles(
                entries, right, at_most=self._n_entries, fold=SumCombiner("id")
            )
            partial_sums_df = layout.apply(
                partial(row_totals, terms=terms, n_axes=len(axis_cols)), schema
            ).drop("n_terms")
            is_final = layout.max_shards == 1 and "owner" not in entries.columns
            return (
                partial_sums_df
                if is_final
                else partial_sums_df.groupBy("id")
                .sum(*total_cols)
                .toDF("id", *total_cols)
            )

        return (
            sum_terms(self._whole)
            if self._pieces is None
            else sum_terms(self._whole).union(sum_terms(self._pieces))
        )


def build_user_and_movie_matrices(
    entries: DataFrame, value_col: str, bounds: SizeBounds
) -> tuple[SparseRows, SparseRows]:
    """Build the user-by-movie matrix of ``value_col`` and its transpose from profile entries within ``bounds``."""
    by_user_df = entries.selectExpr(
        "bigint(user_id) AS id",
        "bigint(item_id) AS key",
        f"double({value_col}) AS value",
    )
    by_movie_df = by_user_df.selectExpr("key AS id", "id AS key", "value")
    n_entries = bounds.n_entries
    return SparseRows(by_user_df, n_entries, bounds.longest_vector), SparseRows(
        by_movie_df, n_entries, bounds.largest_key
    )
