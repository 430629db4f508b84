"""Merge-on-read upserts on plain files: an append-only changelog with a view of the latest rows per key.

Rewriting existing files would make the cost of every micro-batch proportional to the table size. Instead, an upsert
appends only the changed rows, which is atomic and cannot corrupt existing data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from bookyield.operators.keys import filter_by_keys
from bookyield.operators.reuse import cached
from bookyield.sinks.layout import TableSpec
from bookyield.sinks.tables import Table

BATCH_COLUMN = "changed_in_batch"


@dataclass
class KeyedTable:
    """A table where new rows for a key replace the existing ones, unless those rank higher by `spec.precedence`.

    Batch IDs must increase: a batch at or below the last applied ID is treated as a replay and skipped.
    The changelog is compacted after `compact_after` batches, by default one day of one-minute triggers.
    """

    name: str
    changes: Table
    spec: TableSpec
    compact_after: int = 1440

    @property
    def checkpoint(self) -> str:
        return self.changes.checkpoint

    def exists(self) -> bool:
        return self.changes.exists()

    def holds(self, batch: int) -> bool:
        """Return whether `batch` would be skipped as a replay."""
        return batch <= max(self.changes.batches(), default=-1)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.changes.create(
                StructType([*schema, StructField(BATCH_COLUMN, LongType())])
            )
            self._declare_view()

    def register(self) -> None:
        """Register the changelog and the view of its current rows in the catalog."""
        self.changes.register()
        self._declare_view()

    def read(self, with_batch: bool = False) -> DataFrame:
        """Return the current rows. Set `with_batch` to include the ID of the batch that last changed each row."""
        df = self.changes.spark.sql(self.spec.shown_as, rows=self._newest())
        return df if with_batch else df.drop(BATCH_COLUMN)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`. Other keys are filtered out before any shuffle."""
        return self._newest(df.select(*self.spec.key)).drop(BATCH_COLUMN)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert `df` by appending it, without reading existing rows. `batch` defaults to the next batch ID."""
        is_new = not self.exists()
        batch_ids = self.changes.batches()
        last_batch = max(batch_ids, default=-1)
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        self.changes.append(
            df.withColumn(BATCH_COLUMN, lit(batch).cast("bigint")), batch
        )
        if is_new:
            self._declare_view()
        if len(batch_ids) >= self.compact_after:
            self.compact()

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Upsert `merge_fn(existing_df, incoming_df)`, where `existing_df` is limited to the incoming keys.

        `incoming_df` must match the table schema, because it is written as is when the table is empty. This scans
        the changelog, so use it only for tables that stay small, such as those with one row per channel or day.
        """
        if not self.changes.batches():
            self.upsert(incoming_df, batch)
            return
        with cached(incoming_df):
            self.upsert(merge_fn(self.matching(incoming_df), incoming_df), batch)

    def compact(self) -> None:
        """Rewrite the changelog without superseded rows to keep reads fast."""
        if batch_ids := self.changes.batches():
            self.changes.replace(self._newest(), max(batch_ids))

    def _select_newest(self, changes_table: str) -> str:
        key = ", ".join(self.spec.key)
        order_by = ", ".join([*self.spec.precedence, f"{BATCH_COLUMN} DESC"])
        partition_clause = f"PARTITION BY xxhash64({key}), {key}"
        columns = ", ".join(
            (
                f"min({name}) OVER ({partition_clause}) AS {name}"
                if name in self.spec.earliest
                else name
            )
            for name in self.changes.schema().names
        )
        return f"""
            SELECT * EXCEPT (_age)
            FROM (SELECT {columns}, rank() OVER ({partition_clause} ORDER BY {order_by}) AS _age FROM {changes_table})
            WHERE _age = 1
        """

    def _newest(self, keys: DataFrame | None = None) -> DataFrame:
        batch_ids = self.changes.batches()
        changes_df = self.changes.read()
        if keys is not None:
            changes_df = filter_by_keys(changes_df, keys)
        if len(batch_ids) == 1:
            # A single batch has no superseded rows, so skip the shuffle. The filter excludes concurrent appends.
            return changes_df.filter(col(BATCH_COLUMN) <= batch_ids[0])
        return self.changes.spark.sql(
            self._select_newest("{changes}"), changes=changes_df
        )

    def _declare_view(self) -> None:
        view_sql = self.spec.shown_as.format(
            rows=f"({self._select_newest(self.changes.name)})"
        )
        self.changes.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_sql}")
