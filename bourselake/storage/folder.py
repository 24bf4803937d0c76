"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A folder on a Hadoop-compatible file system; all names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString().rstrip("/")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists, or the folder itself if no name is given."""
        return self._files.exists(self._at(name))

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        return [
            entry.getPath().toString().removeprefix(f"{self.path}/")
            for entry in self._glob(pattern)
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last matching entry, if any, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically; raise `FileExistsError` if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            error_class = (
                FileExistsError if self._files.exists(target_path) else OSError
            )
            raise error_class(f"Cannot publish {target_path.toString()}")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits, and return its path."""
        subfolder = self._at(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(subfolder)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the context exits."""
        subfolder = self.make_temporary(prefix)
        try:
            yield subfolder
        finally:
            self._files.delete(self._path_class(subfolder), True)
