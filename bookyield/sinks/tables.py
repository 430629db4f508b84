"""File-backed catalog tables with atomic commits, so an interrupted job never leaves a partial write.

Spark writes each change to a staging directory, which is committed with a single rename:

    <table>/version-000001/<load>/part-*.parquet

An append adds a load directory to the latest version; a replace adds a version and points the catalog at it.
A run never overwrites or deletes another run's files. Like Spark's streaming checkpoints, this requires a file system
with atomic renames and a single writer per table at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bookyield.operators.keys import skew_safe_join
from bookyield.sinks import catalog
from bookyield.sinks.folders import Folder

STREAM_OPTIONS = {
    # Split a large backlog into micro-batches, so an interruption loses at most one batch of work.
    "maxBytesPerTrigger": 128 * 1024**3,
    # By default, Spark ignores files over a week older than the latest one, but late data must be processed.
    "maxFileAge": "36500d",
}

_VERSION_PREFIX = "version-"
_BATCH_PREFIX = "batch-"
_PART_PREFIX = "part-"

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a required table does not exist yet."""


def _make_load_name(batch: int | None) -> str:
    return (
        f"load-{uuid.uuid4().hex}" if batch is None else f"{_BATCH_PREFIX}{batch:012d}"
    )


@dataclass
class Table:
    """An external table, created on first write and discovered from its directory by later sessions."""

    spark: SparkSession
    name: str
    folder: Folder
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    _schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False
    )
    _own_versions: list[Folder] = field(default_factory=list, init=False, repr=False)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes this table, co-located with the data."""
        return f"{self.folder.path}/checkpoint"

    def exists(self) -> bool:
        return bool(self.folder.names(_VERSION_PREFIX))

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the result."""
        version_dir = self._newest_version()
        df = self._load(version_dir, self._schemas.get(version_dir.path))
        self._schemas[version_dir.path] = df.schema
        return df

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the existing rows and all later appends."""
        reader = self.spark.readStream.options(**self._read_options(), **STREAM_OPTIONS)
        return reader.load(self._newest_version().path, self.file_format, self.schema())

    def schema(self) -> StructType:
        """Return the table schema, cached to avoid listing the table's files on every micro-batch."""
        return self._schemas.get(self._newest_version().path) or self.read().schema

    def register(self) -> None:
        """Register the latest version in the catalog so that SQL queries see the current rows."""
        location = self._newest_version().path
        catalog.set_table_location(
            self.spark,
            self.name,
            location,
            self.schema(),
            self.file_format,
            self.partition_by,
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            self.replace(self.spark.range(0).select(*columns))

    def replace(
        self,
        df: DataFrame,
        batch: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Create or replace the table. Readers see the previous version until the new one is committed.

        `verify` is called with the staged data before the commit and can abort it by raising.
        """
        versions = self.folder.names(_VERSION_PREFIX)
        next_version = (
            int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
        )
        version_dir = self.folder / f"{_VERSION_PREFIX}{next_version:06d}"
        with self.folder.staging() as staging_dir:
            self._write(
                df,
                (
                    staging_dir
                    if self.partition_by
                    else staging_dir / _make_load_name(batch)
                ),
            )
            if verify:
                verify(self._load(staging_dir, df.schema))
            staging_dir.publish_as(version_dir)
        self._own_versions.append(version_dir)
        self._schemas[version_dir.path] = df.schema.toNullable()
        self.register()
        log.info("Wrote version %d of %s", next_version, self.name)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Atomically append `df`, matching columns by name.

        Appends with a `batch` ID are idempotent. Because they run every minute, they do not refresh
        the session's cached file listing; call `register` to refresh it.
        """
        if self.partition_by:
            raise ValueError(f"{self.name} is partitioned and can only be replaced.")
        if not self.exists():
            self.replace(df, batch)
            return
        schema = self.schema()
        load_dir = self._newest_version() / _make_load_name(batch)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.name} has the columns {schema.names}, not {df.columns}."
            )
        if load_dir.exists():
            return
        with self.folder.staging() as staging_dir:
            self._write(df.to(schema), staging_dir)
            # Only Spark's first task can write an empty file, so skip the read when there are multiple part files.
            if (
                len(staging_dir.names(_PART_PREFIX)) <= 1
                and self._load(staging_dir, schema).isEmpty()
            ):
                log.info("Nothing to append to %s", self.name)
                return
            staging_dir.publish_as(load_dir)
        if batch is None:
            self.register()
        log.info("Appended to %s", self.name)

    def without_stored(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Anti-join `df` against the table on `key_columns`, reading only those columns from the table."""
        if not self.exists():
            return df
        return skew_safe_join(
            df, self.read().select(*key_columns).distinct(), key_columns, "left_anti"
        ).select(*df.columns)

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        self.append(self.without_stored(df, key_columns))

    def holds(self, batch: int) -> bool:
        """Return whether `batch` has already been appended."""
        return (
            self.exists() and (self._newest_version() / _make_load_name(batch)).exists()
        )

    def batches(self) -> list[int]:
        """Return the batch IDs in the latest version, in ascending order."""
        names = self._newest_version().names(_BATCH_PREFIX) if self.exists() else []
        return [int(name.removeprefix(_BATCH_PREFIX)) for name in names]

    def superseded_folders(self) -> list[str]:
        """Return the paths of older versions, which a retention job may delete once no query reads them."""
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names(_VERSION_PREFIX)[:-1]
        ]

    def remove_own_superseded(self) -> None:
        """Delete superseded versions written by this instance. Versions from other runs are left untouched."""
        while len(self._own_versions) > 1:
            self._own_versions.pop(0).remove()

    def _newest_version(self) -> Folder:
        versions = self.folder.names(_VERSION_PREFIX)
        if not versions:
            raise MissingTableError(
                f"Table {self.name} does not exist in {self.folder.path}."
            )
        return self.folder / versions[-1]

    def _read_options(self) -> dict[str, bool]:
        return {"recursiveFileLookup": not self.partition_by}

    def _load(self, source: Folder, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            source.path, self.file_format, schema, **self._read_options()
        )

    def _write(self, df: DataFrame, target: Folder) -> None:
        df.write.save(
            target.path, self.file_format, partitionBy=list(self.partition_by)
        )
