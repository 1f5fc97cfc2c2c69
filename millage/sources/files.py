"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the session's Hadoop FileSystem API, so any supported URI scheme works."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        """Read the entire file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Move the file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"could not move {self.qualified()} to {target.qualified()}"
            )

    def publish_text(self, text: str) -> None:
        """Create the file atomically via a temporary file and a rename. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer has already created {self.qualified()}"
            )


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the directories under ``parent`` that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return list(
        map(
            posixpath.dirname,
            HadoopPath(spark, posixpath.join(parent, pattern, "_SUCCESS")).matches(),
        )
    )
