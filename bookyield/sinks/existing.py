"""Existing catalog tables that are created elsewhere and shared with other readers and writers.

Appends use Spark's native writer, which preserves the table's format, partitioning and location and works on any
storage that Spark can write to. Atomicity depends on the table format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookyield.sinks.tables import MissingTableError


@dataclass(frozen=True)
class ExistingTable:
    """An existing table, identified by its catalog name."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            raise MissingTableError(f"The catalog has no table {self.name}.")

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other writers."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, matching names case-insensitively and filling missing columns with null."""
        input_columns = {name.lower() for name in df.columns}
        schema = self.spark.table(self.name).schema
        if input_columns.isdisjoint(name.lower() for name in schema.names):
            raise ValueError(f"{self.name} has none of the columns {df.columns}.")
        return df.to(schema.toNullable())

    def append(self, df: DataFrame) -> None:
        self.conform(df).write.insertInto(self.name)
