"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, parent: str) -> Iterator[str]:
        """Yield a unique temporary path under ``parent``. Only that path is deleted on exit."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        temp_dir = cls(spark, path)
        try:
            yield path
        finally:
            temp_dir._files.delete(temp_dir._path, True)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def _matches(self, pattern: str) -> list:
        return list(self._files.globStatus(self._child(pattern)) or [])

    @property
    def depth(self) -> int:
        """The number of components in the directory's absolute path."""
        return self._files.makeQualified(self._path).depth()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_content(self, pattern: str) -> bool:
        """Return whether any file matching the glob ``pattern`` is non-empty."""
        return any(status.getLen() for status in self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the paths matching the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self._child(new_name)} exists already")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {self._child(name)} to {new_name}")

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.pending-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
