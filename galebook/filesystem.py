"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches the path or glob ``pattern``."""
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._hadoop.exists(path):
            return []
        return [status.getPath().getName() for status in self._hadoop.listStatus(path)]

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, so readers never see a partial write."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was written by someone else")
