"""Direct binary file I/O from tasks, on any file system accessible to both Spark and Arrow."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from bookyield.sinks.folders import Folder, to_arrow_uri


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    return Folder.at(spark, path).path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its qualified path. Raise `FileExistsError` if it is not empty."""
    output_dir = Folder.at(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{output_dir.path} is not empty.")
    filesystem, fs_path = resolve_filesystem(output_dir.path)
    filesystem.create_dir(fs_path)
    return output_dir.path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` on success.

    A lost task leaves at most a hidden temporary file behind, and its retry commits to the same output paths.
    """
    filesystem, fs_path = resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f".unfinished-{uuid.uuid4().hex}"
    )
    sink = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with sink:
            yield sink
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


@contextmanager
def workspace(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for one task under `parent` and delete it on exit."""
    filesystem, fs_path = resolve_filesystem(f"{parent}/{uuid.uuid4().hex}")
    filesystem.create_dir(fs_path)
    try:
        yield fs.SubTreeFileSystem(fs_path, filesystem)
    finally:
        filesystem.delete_dir(fs_path)
