"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Resolve ``name`` against this directory unless it is already fully qualified."""
        return name if ":/" in name else f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._hadoop_path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in ascending order."""
        return [self._name_of(status) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        statuses = self._glob(pattern)
        return self._name_of(statuses[len(statuses) - 1]) if statuses else None

    def create(self, name: str) -> str:
        """Create a subdirectory if it does not exist and return its path."""
        self._system.mkdirs(self._hadoop_path(name))
        return self.path(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a subdirectory, which must not already exist, and delete it on exit."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        try:
            yield self.create(name)
        finally:
            self._system.delete(self._hadoop_path(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(f"Could not rename {self.path(name)} to {new_name}.")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _hadoop_path(self, name: str):
        return self._path_type(self.path(name))

    def _glob(self, pattern: str):
        return self._system.globStatus(self._hadoop_path(pattern)) or []

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")
