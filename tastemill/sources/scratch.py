"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer
its true size. Each application works in a folder of its own making, which goes when it exits.
Only a local session may leave the setting out; it then works in its ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tastemill.session import shuffle_partitions
from tastemill.sources.files import ManagedDirectory

# Limit memory use for large rows: by default Parquet buffers 100 rows before checking their size,
# and readers load a whole row group at once.
LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 64 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_run_dirs: dict[tuple[str, str], str] = {}
_setup_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_warehouse_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _get_run_dir(spark: SparkSession) -> str:
    with _setup_lock:
        base_dir = _get_warehouse_dir(spark)
        run_key = (spark.sparkContext.applicationId, base_dir)
        if run_key not in _run_dirs:
            run_dir = ManagedDirectory(
                spark, f"{base_dir.rstrip('/')}/tastemill-{uuid.uuid4().hex}"
            )
            run_dir.remove_at_exit()
            _run_dirs[run_key] = run_dir.path
        return _run_dirs[run_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_scope_dir.get() or _get_run_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _use_scratch_dir(folder: str) -> Iterator[None]:
    token = _scope_dir.set(folder)
    try:
        yield
    finally:
        _scope_dir.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the ``with`` block on exit. Long-running jobs need this to free storage."""
    scope_dir = ManagedDirectory(spark, scratch_path(spark, "scope"))
    try:
        with _use_scratch_dir(scope_dir.path):
            yield
    finally:
        scope_dir.remove()


class IterationScratch:
    """Scratch storage for a loop. Each iteration's tables are deleted once the following iteration completes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: ManagedDirectory | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Open the scope for one iteration, which must materialize everything that later iterations need."""
        iteration_dir = ManagedDirectory(self._spark, scratch_path(self._spark, "pass"))
        with _use_scratch_dir(iteration_dir.path):
            yield
        if self._previous is not None:
            self._previous.remove()
        self._previous = iteration_dir


def materialize(frame: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back. Set ``large_rows`` if rows can be megabytes in size."""
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    writer = frame.write.options(**(LARGE_ROW_OPTIONS if large_rows else {}))
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize ``frame`` bucketed by ``key``, so joins and aggregations on that key avoid a shuffle.

    Each task should hold few keys. Bucketing requires a catalog table, so an empty one is created first to check
    permissions. If that fails, log a warning and fall back to an unbucketed scratch table, which needs a shuffle.
    """
    try:
        _write_bucketed_table(frame.limit(0), key, label)
    except (PySparkException, Py4JJavaError) as exc:
        logging.getLogger(__name__).warning(
            "cannot create a bucketed table, so %s will shuffle: %s", label, exc
        )
        return materialize(frame, label)
    return _write_bucketed_table(frame, key, label)


def _write_bucketed_table(frame: DataFrame, key: str, label: str) -> DataFrame:
    """Write a bucketed table and drop its catalog entry, since the returned DataFrame retains the bucket spec."""
    spark = frame.sparkSession
    table_name = f"tastemill_{uuid.uuid4().hex}"
    n_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    frame.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
