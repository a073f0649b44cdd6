"""SparkSession setup and the Spark configs used to tune the library for a cluster."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config. Settings affect how work is partitioned but never change an exact result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Left and right matrix entries, respectively, held by each task of a block matrix multiplication.
BLOCK_ENTRIES = Setting("spark.tastemill.blockEntries", 500_000)
SHARD_ENTRIES = Setting("spark.tastemill.shardEntries", 5_000_000)
# Rater count at which a movie is considered hot: it is split across tasks and pruned where possible.
HOT_GROUP_SIZE = Setting("spark.tastemill.crowdSize", 10_000)
# If a full neighbour scan needs at least this many products, users are first partitioned into prunable segments.
SCAN_PRODUCTS = Setting("spark.tastemill.scanProducts", 100_000_000_000)
# Row count above which a join key is considered hot. Also the minimum size of each of its salted partitions.
HOT_KEY_ROWS = Setting("spark.tastemill.hotKeyRows", 2_000)
# Maximum rows of one group, such as a user's history, processed by a single task. Larger groups are split.
GROUP_ROWS = Setting("spark.tastemill.groupRows", 200_000)
# Maximum bucket size in bytes for tables that are read by key.
BUCKET_BYTES = Setting("spark.tastemill.bucketBytes", 16 * 2**20)
# Inputs up to this size have too few Parquet row groups to use all cores without repartitioning.
SMALL_INPUT_BYTES = Setting("spark.tastemill.smallInputBytes", 64 * 2**20)


def build_session(
    app_name: str = "tastemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # These jobs have more stages than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the application can run in parallel."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs use idle cores, and return the results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
