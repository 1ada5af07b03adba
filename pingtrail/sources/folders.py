"""Folder operations on any Hadoop-compatible file system, resolved from the path."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """File count and total size of a folder, including subfolders."""

    n_files: int
    n_bytes: int

    @classmethod
    def total(cls, usages: Sequence[StorageUsage]) -> StorageUsage:
        """Sum the storage usage of several folders."""
        return cls(
            sum(usage.n_files for usage in usages),
            sum(usage.n_bytes for usage in usages),
        )


class _HadoopHandles:
    """JVM handles used by a folder, cached because each lookup is a Py4J call."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self.scala = getattr(spark._jvm, "scala.Predef")
        self.fs = self.path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def paths(self, statuses: Any) -> list[str]:
        """Return the paths in a listing, fetched as a single string to avoid three JVM calls per path."""
        listing = self.scala.genericWrapArray(
            self.file_util.stat2Paths(statuses)
        ).mkString("\0")
        return listing.split("\0") if listing else []


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Handles only paths and small metadata files, never row data."""

    spark: SparkSession
    path: str
    _hadoop: _HadoopHandles

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return the folder at a path or URI."""
        return cls(spark, path.rstrip("/"), _HadoopHandles(spark, path))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._hadoop)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._hadoop.fs.makeQualified(self._location).toString()

    def fresh_child(self, prefix: str = "") -> Folder:
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._hadoop.fs.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        if not self._hadoop.fs.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")
        return self

    def children(self) -> list[Folder]:
        """List the entries visible to Spark, sorted by name. Return an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._hadoop.paths(self._hadoop.fs.listStatus(self._location))
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def partitions[T](self, parse_value: Callable[[str], T]) -> list[tuple[T, Folder]]:
        """List the parsed value and folder of each ``<column>=<value>`` partition, sorted by value."""
        return sorted(
            {
                parse_value(_parse_partition_value(child.name)): child
                for child in self.children()
            }.items()
        )

    def partition_files(self) -> list[tuple[str, list[Folder]]]:
        """List the value and data files of each ``<column>=<value>`` partition, sorted by value."""
        files_by_partition = defaultdict(list)
        for path in self._hadoop.paths(
            self._hadoop.fs.globStatus((self / "*" / "part-*")._location)
        ):
            *_, subfolder, name = path.split("/")
            files_by_partition[_parse_partition_value(subfolder)].append(
                self / subfolder / name
            )
        return sorted(files_by_partition.items())

    def usage(self) -> StorageUsage:
        """Return the file count and total bytes under the folder."""
        summary = self._hadoop.fs.getContentSummary(self._location)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def move_to(self, target: Folder, modified_millis: int | None = None) -> None:
        """Rename atomically, optionally setting the modification time. The target's parent must exist."""
        source = self._location
        destination = target._location
        if self._hadoop.fs.exists(destination):
            raise FileExistsError(target.path)
        if modified_millis is not None:
            self._hadoop.fs.setTimes(source, modified_millis, -1)
        if not self._hadoop.fs.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_note(self, name: str) -> str:
        """Read a small metadata file in the folder as text."""
        stream = self._hadoop.fs.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata file."""
        temp_file = self.fresh_child("_")
        stream = self._hadoop.fs.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def temporary_child(self, prefix: str) -> TemporaryFolder:
        """Create a temporary subfolder that is deleted when the Spark application exits, unless removed earlier."""
        child = self.fresh_child(prefix).create()
        self._hadoop.fs.deleteOnExit(child._location)
        return TemporaryFolder(self.spark, child.path, self._hadoop)

    @property
    def _location(self) -> Any:
        return self._hadoop.path(self.path)


class TemporaryFolder(Folder):
    """A folder created by :meth:`Folder.temporary_child` in this run. Only these folders support deletion."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._hadoop.fs.delete(self._location, True)
        self._hadoop.fs.cancelDeleteOnExit(self._location)


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
