"""Directory operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI that Arrow file systems accept."""
    scheme, _, rest = path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


@dataclass(frozen=True)
class Folder:
    """A reference to a directory, which may not exist yet."""

    path: str
    _system: JavaObject
    _path_class: JavaClass

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return a Folder for `path`, resolved to an absolute path with its file system scheme."""
        sc = spark.sparkContext
        path_class = sc._jvm.org.apache.hadoop.fs.Path
        fs = path_class(path).getFileSystem(sc._jsc.hadoopConfiguration())
        return cls(fs.makeQualified(path_class(path)).toString(), fs, path_class)

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=posixpath.join(self.path, name))

    @cached_property
    def _handle(self) -> JavaObject:
        return self._path_class(self.path)

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the direct children that start with `prefix`."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def put(self, name: str, content: bytes) -> str:
        """Write a new small file to this directory and return its path."""
        stream = self._system.create((self / name)._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).path

    def publish_as(self, target: Folder) -> None:
        """Atomically rename this directory to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(
                f"Could not publish {target.path}; is another job writing to the same table?"
            )

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the current run."""
        self._system.delete(self._handle, True)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subdirectory, deleting any unpublished output on exit."""
        staging_dir = self / f"staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()
