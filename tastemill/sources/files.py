"""I/O for small metadata files, such as reports and manifests, on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, document: Any) -> None:
        """Atomically create a JSON file, failing if ``path`` already exists."""
        temp_path = self._draft(path, document)
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(
                f"could not publish {path}: another writer got there first"
            )

    def replace_json(self, path: str, document: Any) -> None:
        """Write a JSON file, replacing any existing file only once the new one is complete."""
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileContext")
        temp_path, target_path = map(
            self._fs.makeQualified, (self._draft(path, document), self._path(path))
        )
        file_context_cls.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            temp_path, target_path, options
        )

    def _draft(self, path: str, document: Any):
        """Write ``document`` to a hidden temporary file next to ``path``, and return its Hadoop path."""
        temp_path = self._path(
            self._path(path).getParent(), f"_draft-{uuid.uuid4().hex}.json"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(
                (
                    json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False)
                    + "\n"
                ).encode()
            )
        finally:
            stream.close()
        return temp_path

    def make_folder(self, path: str) -> str:
        """Create a directory if it does not exist, and return its path."""
        self._fs.mkdirs(self._path(path))
        return path


class ManagedDirectory(FileSystem):
    """A directory created by this run, and therefore safe for it to delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        self.path = self.make_folder(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(self.path))
