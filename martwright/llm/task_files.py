"""File writes and byte-range reads from Spark tasks, in a directory shared by all executors.

Supports any PyArrow file system: a shared mount, HDFS or an object store.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs

MAX_OPEN_FILES = 32
WRITE_BUFFER_BYTES = 1 << 20


class TaskFolder:
    """A handle to a directory, given by its Spark-qualified path, for use within a single task."""

    def __init__(self, location: str):
        if location.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = location.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )
        filesystem, root = self._files, self._root
        self._opened = lru_cache(MAX_OPEN_FILES)(
            lambda name: filesystem.open_input_file(f"{root}/{name}")
        )

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is renamed to ``name`` only when the write completes."""
        path = f"{self._root}/{name}"
        self._files.create_dir(self._root)
        with self._files.open_output_stream(
            f"{path}.open", buffer_size=WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        self._files.move(f"{path}.open", path)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self._opened(name)
        return file.read_at(file.size() - offset if length is None else length, offset)
