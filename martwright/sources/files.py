"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop client."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# IDs make up most of every table, and the default Snappy codec does not compress random strings.
PARQUET_CODEC = "zstd"


class Folder:
    """A folder on a local disk, on HDFS or in an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location: str = self._files.makeQualified(self._path(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching a glob pattern."""
        matches = self._files.globStatus(self._path(self / pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(self / f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._path(self / name)
        ):
            raise FileExistsError(self / name)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        location = self._create_subfolder(prefix)
        self._files.deleteOnExit(self._path(location))
        return location

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        location = self._create_subfolder(prefix)
        try:
            yield location
        finally:
            self._files.delete(self._path(location), True)

    def _create_subfolder(self, prefix: str) -> str:
        location = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(location))
        return location
