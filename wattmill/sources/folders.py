"""Basic file operations on Spark's configured file system. This module never deletes files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified path. The catalog would resolve a relative path against its warehouse directory."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create the folder if it does not exist, and return its location as an escaped URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop.Path(self._path, f".{uuid.uuid4().hex}")
        target = self._hadoop.Path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer")
