"""Directory operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import math
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every executor."""
        return self._fs.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder matching `pattern`; empty if the folder is missing."""
        statuses = self._fs.globStatus(self._to_path(self._path, pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._to_path(self._path, name))

    def has_data(self) -> bool:
        """Return whether this folder contains anything besides markers and uncommitted writes."""
        if not self._fs.exists(self._path):
            return False
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def size(self, max_files: int) -> float:
        """Return the size in bytes of a file or a flat folder with fewer than `max_files` files.

        For anything else, including a missing path, stop listing and return infinity.
        """
        if not self._fs.exists(self._path):
            return math.inf
        entries = self._fs.listStatusIterator(self._path)
        total = 0
        for _ in range(max_files):
            if not entries.hasNext():
                return total
            if (entry := entries.next()).isDirectory():
                break
            total += entry.getLen()
        return math.inf

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under this folder, or 0 if it is missing."""
        if not self._fs.exists(self._path):
            return 0
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder, returning an empty string if it is missing."""
        if not self.holds(name):
            return ""
        with closing(self._fs.open(self._to_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a small file in this folder, overwriting any existing content."""
        with closing(self._fs.create(self._to_path(self._path, name))) as stream:
            stream.write(bytearray(text.encode()))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Move the folder to `path`, which must not already exist."""
        if not self._fs.rename(self._path, self._to_path(path)):
            raise OSError(f"could not move {self.uri} to {path}")


class ManagedFolder(Folder):
    """A uniquely named folder created on instantiation. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A `ManagedFolder` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.deleteOnExit(self._path)
