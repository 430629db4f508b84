"""The bronze, silver and gold databases and the root directory for their tables."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from bookyield.session import new_scratch_path
from bookyield.sinks.folders import Folder
from bookyield.sinks.keyed import BATCH_COLUMN, KeyedTable
from bookyield.sinks.layout import ALL_TABLES, TableSpec
from bookyield.sinks.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables named `<prefix>_<layer>.<table>` and stored in `<root>/<layer>/<table>`.

    Databases and tables are created on first write.
    """

    spark: SparkSession
    root: str
    prefix: str = "marketing"
    file_format: str = "parquet"
    _tables: dict[TableSpec, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.prefix, re.ASCII):
            raise ValueError(
                f"A database prefix has only letters, digits and underscores: {self.prefix!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse under the checkpoint directory for ad hoc job runs."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a table to append to or replace, which may not exist yet. For a keyed table, return its changelog."""
        if spec not in self._tables:
            name = self._name(spec) + ("_changes" if spec.key else "")
            table_dir = Folder.at(self.spark, self.root) / spec.layer / spec.name
            self._tables[spec] = Table(
                self.spark, name, table_dir, self.file_format, spec.partition_by
            )
        return self._tables[spec]

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Return a table to upsert into, which may not exist yet."""
        return KeyedTable(self._name(spec), self.table(spec), spec)

    def stored_tables(self) -> dict[str, DataFrame]:
        """Register all existing tables in the catalog and return them keyed by unqualified name."""
        dfs_by_name = {}
        for spec in ALL_TABLES:
            table = self.keyed_table(spec) if spec.key else self.table(spec)
            if table.exists():
                table.register()
                dfs_by_name[spec.name] = self.spark.table(table.name).drop(BATCH_COLUMN)
        return dfs_by_name

    def _name(self, spec: TableSpec) -> str:
        return f"{self.prefix}_{spec.layer}.{spec.name}"
