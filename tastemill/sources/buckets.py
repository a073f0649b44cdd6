"""Tables hash-bucketed by key, so that looking up a few keys reads only a few files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tastemill.operators.joins import estimate_size_bytes, lookup, materialize_if_large
from tastemill.session import BUCKET_BYTES
from tastemill.sources.scratch import scratch_path

# Bucket counts are powers of two up to this limit, which also caps the bucket ids a lookup collects to the driver.
MAX_BUCKETS = 2**16


def _max_bucket_hash(key: Sequence[str]) -> Column:
    return F.pmod(
        F.hash(*(F.col(name).cast("long") for name in key)), F.lit(MAX_BUCKETS)
    )


def write_buckets(df: DataFrame, key: Sequence[str], size_bytes: int, path: str) -> int:
    """Write ``df`` (about ``size_bytes``) bucketed by the integer columns ``key``, and return the bucket count."""
    n_buckets = (
        min(
            2 ** (size_bytes // BUCKET_BYTES.of(df.sparkSession)).bit_length(),
            MAX_BUCKETS,
        )
        if key
        else 1
    )
    if n_buckets == 1:
        df.write.parquet(path)
    else:
        bucketed_df = df.withColumn("bucket", _max_bucket_hash(key) % n_buckets).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)
    return n_buckets


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_buckets`, including its ``bucket`` column."""
    return spark.read.schema(
        StructType([*schema, StructField("bucket", IntegerType())])
    ).parquet(path)


class KeyFilter:
    """A filter on the distinct values of ``key`` in a DataFrame."""

    def __init__(self, keys_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._values = materialize_if_large(keys_df.select(*key).distinct(), "wanted")

    @cached_property
    def _finest_buckets(self) -> list[int]:
        return [
            bucket
            for [bucket] in self._values.select(_max_bucket_hash(self._key))
            .distinct()
            .collect()
        ]

    def prune(self, bucketed_df: DataFrame, n_buckets: int) -> DataFrame:
        """Prune ``bucketed_df`` to the buckets that may contain a requested key."""
        if n_buckets == 1:
            return bucketed_df
        bucket_ids = sorted({bucket % n_buckets for bucket in self._finest_buckets})
        return bucketed_df.filter(
            f"bucket IN ({', '.join(map(str, bucket_ids))})" if bucket_ids else "false"
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the requested keys with a semi join."""
        return lookup(df, self._values, self._key, "semi")


class KeyedTable:
    """A bucketed scratch copy of a table, written once for repeated lookups of a few keys."""

    def __init__(self, table: DataFrame, *key: str):
        spark, self._key = table.sparkSession, key
        path = scratch_path(spark, "keyed")
        self._n_buckets = write_buckets(table, key, estimate_size_bytes(table), path)
        self._opened = read_buckets(spark, path, table.schema)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows whose key appears in ``keys_df``."""
        key_filter = KeyFilter(keys_df, self._key)
        return key_filter.among(key_filter.prune(self._opened, self._n_buckets)).select(
            *self._opened.columns[:-1]
        )
