"""Helpers for temporarily overriding Spark configuration and running queries concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tastemill import session

# These settings force a few hundred rows through the terabyte-scale code paths: broadcast joins are disabled,
# hot keys are salted, long histories are split, and matrix products are partitioned into many tiles.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    session.BLOCK_ENTRIES.key: 40,
    session.SHARD_ENTRIES.key: 250,
    session.HOT_GROUP_SIZE.key: 25,
    session.HOT_KEY_ROWS.key: 10,
    session.GROUP_ROWS.key: 40,
    session.BUCKET_BYTES.key: 4_000,
    session.SMALL_INPUT_BYTES.key: 0,
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compute_all(
    builders: Mapping[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future]:
    """Collect each DataFrame as an Arrow table and return the completed futures by key.

    The jobs run concurrently because each is too small to use all cores.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda build=build: build().toArrow())
            for key, build in builders.items()
        }
