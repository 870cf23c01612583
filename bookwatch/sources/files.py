"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a single file rather than a folder or glob pattern."""
        return self._system.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def data_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each Parquet file in `folder`."""
        entries = self._system.listStatus(self._path(folder))
        return [
            e.getLen() for e in entries if e.getPath().getName().endswith(".parquet")
        ]

    def make_folder(self, folder: str) -> None:
        """Create `folder` if it doesn't exist."""
        self._system.mkdirs(self._path(folder))

    def last_in_series(self, path_fn: Callable[[int], str]) -> int:
        """Return the highest number in a contiguous file sequence starting at 1, or 0 if empty.

        Uses exponential search to avoid listing the files.
        """
        upper_bound = 1
        while self.exists(path_fn(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.exists(path_fn(n))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a temporary file and rename it to `path`, so readers never see a partial write.

        Raises `FileExistsError` if `path` already exists.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def new_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted on application exit."""
        folder = f"{parent.rstrip('/')}/bookwatch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder
