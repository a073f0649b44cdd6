"""A directory of Parquet tables with atomic multi-table transactions.

Each transaction writes new data directories, then commits a small versioned manifest listing the
active ones. A failed transaction commits nothing, so readers still see the previous snapshot and it
is safe to retry. Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.joins import estimate_size_bytes, union_all
from tastemill.sources.buckets import KeyFilter, read_buckets, write_buckets
from tastemill.sources.files import FileSystem

# Number of same-generation parts that are compacted into a single part of the next generation.
COMPACT_EVERY = 16

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``fold`` merges appended rows for the same record, turning an append into a merge-on-read upsert
    whose cost depends only on the new rows. It receives and must preserve the ``version`` column, which
    identifies the transaction that wrote each row, and must be safe to reapply to its own output. Full
    replacements and compacted appends are bucketed by the integer columns ``key``.
    """

    name: str
    schema: str
    fold: MergeFunction | None = None
    key: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        """The schema of the table's data files, including ``version``."""
        return StructType.fromDDL(f"{self.schema}, version BIGINT").toNullable()


def latest_by_key(*key: str) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc("version"))
        )
        return df.withColumn("age", row_number).filter("age = 1").drop("age")

    return merge


def sum_by_key(*key: str) -> MergeFunction:
    """Return a merge function that sums the value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*key, "version")
        )
        return df.groupBy(*key).agg(*sums, F.max("version").alias("version"))

    return merge


class Snapshot:
    """A view of a store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict[str, Any]):
        self.spark = spark
        self.path = path
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The manifest version, incremented by each transaction."""
        return self._manifest["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values stored in the manifest, such as model parameters."""
        return self._manifest["properties"]

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self.read_versioned(table).drop("version")

    def read_versioned(self, table: Table) -> DataFrame:
        """Read a table, including the ``version`` that last modified each row."""
        return self._folded(table, self._parts(table))

    def read_unfolded(self, table: Table) -> DataFrame:
        """Read all appended rows unmerged, for callers that filter first and then merge the rows themselves."""
        return self._scan(table, self._parts(table)).drop("version")

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``, scanning only recent appends and matching buckets."""
        return self._folded(
            table, self._parts(table), KeyFilter(keys_df, table.key)
        ).drop("version")

    def _parts(self, table: Table) -> list[dict[str, Any]]:
        return self._manifest["tables"].get(table.name, [])

    def _folded(
        self,
        table: Table,
        parts: list[dict[str, Any]],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        df = self._scan(table, parts, key_filter)
        return (
            table.fold(df).select(*df.columns) if table.fold and len(parts) > 1 else df
        )

    def _scan(
        self,
        table: Table,
        parts: list[dict[str, Any]],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        bucket_counts = {
            f"{self.path}/{table.name}/{part['folder']}": part.get("buckets", 1)
            for part in parts
        }
        schema = table.stored_schema
        unbucketed_paths = [path for path in bucket_counts if bucket_counts[path] == 1]
        scans = [
            (
                self.spark.read.schema(schema).parquet(*unbucketed_paths)
                if unbucketed_paths
                else self.spark.range(0).select().to(schema)
            )
        ]
        for path in sorted(bucket_counts.keys() - unbucketed_paths):
            bucketed_df = read_buckets(self.spark, path, schema)
            scans.append(
                (
                    key_filter.prune(bucketed_df, bucket_counts[path])
                    if key_filter
                    else bucketed_df
                ).drop("bucket")
            )
        return (
            key_filter.among(union_all(scans)).select(*schema.names)
            if key_filter
            else union_all(scans)
        )


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until committed."""

    def append(self, table: Table, df: DataFrame, size_bytes: int = 0) -> DataFrame:
        """Append ``df``, which must already be merged, and return the written rows.

        ``size_bytes`` determines the bucket count.
        """
        part = self._write(
            table,
            df.selectExpr("*", f"{self.version}L AS version"),
            size_bytes,
            generation=0,
        )
        parts = [*self._parts(table), part]
        while (
            len(tail := parts[-COMPACT_EVERY:]) == COMPACT_EVERY
            and tail[0]["generation"] == tail[-1]["generation"]
        ):
            tail_bytes = estimate_size_bytes(self._scan(table, tail))
            generation = tail[0]["generation"] + 1
            parts[-COMPACT_EVERY:] = [
                self._write(table, self._folded(table, tail), tail_bytes, generation)
            ]
        self._manifest["tables"][table.name] = parts
        return self._scan(table, [part]).drop("version")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and return the written rows.

        The size of the files backing ``df`` determines the bucket count.
        """
        self._manifest["tables"][table.name] = []
        return self.append(table, df, estimate_size_bytes(df) if table.key else 0)

    def new_folder(self, name: str) -> str:
        """Register and return a path for files of any format, superseding earlier ones under ``name``."""
        self._manifest["tables"][name] = [{"folder": (dir_name := self._unused_name())}]
        return f"{self.path}/{name}/{dir_name}"

    def _unused_name(self) -> str:
        return f"{self.version:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, table: Table, df: DataFrame, size_bytes: int, generation: int
    ) -> dict[str, Any]:
        dir_name = self._unused_name()
        schema = table.stored_schema
        typed_df = df.select(*schema.names).to(schema)
        path = f"{self.path}/{table.name}/{dir_name}"
        return {
            "folder": dir_name,
            "generation": generation,
            "buckets": write_buckets(typed_df, table.key, size_bytes, path),
        }


class Store(Snapshot):
    """The store at ``path``, as of when it was opened plus any transactions committed through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystem(spark, path)
        self._manifests = f"{path}/manifests"
        latest = self._files.names_in(self._manifests)[-1:]
        empty_manifest = {"version": 0, "tables": {}, "applied": {}, "properties": {}}
        super().__init__(
            spark,
            path,
            (
                self._files.read_json(f"{self._manifests}/{latest[0]}")
                if latest
                else empty_manifest
            ),
        )

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether ``batch_id`` or a later batch from ``source`` has already been committed."""
        return self._manifest["applied"].get(source, -1) >= batch_id

    @contextmanager
    def change(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[Transaction]:
        """Open a transaction that commits if the ``with`` block succeeds, recording ``batch_id`` for any ``source``."""
        manifest = {**copy.deepcopy(self._manifest), "version": self.version + 1}
        if source is not None:
            manifest["applied"][source] = batch_id
        yield Transaction(self.spark, self.path, manifest)
        self._files.create_json(
            f"{self._manifests}/{manifest['version']:010d}.json", manifest
        )
        self._manifest = manifest

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the manifest, for a retention job to delete once no longer in use."""
        unused_dirs = []
        for name, parts in self._manifest["tables"].items():
            active_dirs = {part["folder"] for part in parts}
            dir_names = self._files.names_in(f"{self.path}/{name}")
            unused_dirs += [
                f"{self.path}/{name}/{dir_name}"
                for dir_name in dir_names
                if dir_name not in active_dirs
            ]
        return unused_dirs


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace the result at ``path`` with ``df``, and return the written rows."""
    table = Table("rows", df.schema.toDDL())
    with Store(df.sparkSession, path).change() as txn:
        txn.properties["schema"] = table.schema
        return txn.replace(table, df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest result committed to ``path`` by :func:`publish`."""
    store = Store(spark, path)
    if "schema" not in store.properties:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return store.read(Table("rows", store.properties["schema"]))
