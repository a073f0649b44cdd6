"""Apply vectorised functions to DataFrame rows in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tastemill.llm.columns import quoted_col

# Bytes of text that a task processes at once. Temporary arrays can be up to about 20 times this size.
SLICE_BYTES = 4 * 2**20


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of about ``SLICE_BYTES``, measured on the first column (text or numeric list)."""
    for batch in filter(len, batches):
        first_col = batch.column(0)
        is_list = pa.types.is_list(first_col.type)
        lengths = (
            (pc.list_value_length if is_list else pc.binary_length)(first_col)
            .fill_null(0)
            .to_numpy()
        )
        slice_ids = (
            np.cumsum(lengths, dtype=np.int64) * (8 if is_list else 1) // SLICE_BYTES
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`slices`, but merge small slices up to ``SLICE_BYTES``, for work that benefits from large batches."""
    buffer, n_bytes = [], 0
    for batch in slices(batches):
        if buffer and n_bytes + batch.column(0).nbytes > SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
        buffer.append(batch)
        n_bytes += batch.column(0).nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    result_ddl: str,
    passthrough: Sequence[str],
) -> DataFrame:
    """Return one row per row of ``df``: the ``passthrough`` columns, followed by those declared in ``result_ddl``.

    ``func`` takes one array per input and returns one per result. Results replace passthrough columns of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        quoted_col(name)
        for name in passthrough
        if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*passthrough_cols).schema, *result_schema])
    n_inputs = len(inputs)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch(
                [*batch.columns[n_inputs:], *func(*batch.columns[:n_inputs])],
                names=schema.names,
            )

    # mapInArrow does not support input column names that are duplicated or contain a dot.
    aliased_cols = [
        column.alias(f"c{i}") for i, column in enumerate([*inputs, *passthrough_cols])
    ]
    return df.select(*aliased_cols).mapInArrow(map_batches, schema)


def gather_and_concat(index_lists: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """For each list in ``index_lists``, concatenate the entries of ``parts`` at those indexes."""
    gathered = parts.take(index_lists.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(index_lists.offsets), gathered.values
    )
