"""Helpers for starting streaming queries that write each micro-batch to a table exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from bookyield.session import (
    use_default_settings,
    expected_cores,
    apply_recommended_settings,
    temporary_settings,
)
from bookyield.sinks.keyed import KeyedTable
from bookyield.sinks.tables import Table

# A foreachBatch callback: takes the micro-batch DataFrame and its batch ID.
BatchWriter = Callable[[DataFrame, int], object]

# A trigger is either a processing-time interval or AVAILABLE_NOW, which processes the backlog and then returns.
EVERY_MINUTE = "1 minute"
AVAILABLE_NOW = "available-now"


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings for streaming queries, used unless the session overrides them."""
    return {
        # Unbounded state outgrows the heap, so store it on disk in RocksDB and checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The state partition count is permanently fixed by the first run and does not adapt to the cluster size.
        "spark.sql.shuffle.partitions": str(expected_cores(spark)),
    }


def start_stream(
    stream_df: DataFrame,
    write_fn: BatchWriter,
    name: str,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_fn` on each micro-batch, using `checkpoint` as its checkpoint location.

    After a restart, Spark replays the last batch with the same batch ID, so `write_fn` must be idempotent.
    """

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries, but stages after the stateful operator need it to size their tasks.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_fn(batch_df, batch_id)

    spark = stream_df.sparkSession
    apply_recommended_settings(spark)
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = (
        stream_df.writeStream.queryName(name)
        .outputMode(output_mode)
        .trigger(**trigger_options)
    )
    with use_default_settings(spark, _stream_settings(spark)):
        query = writer.foreachBatch(write_with_aqe).start(checkpointLocation=checkpoint)
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def for_each_batch(
    table: Table | KeyedTable,
    stream_df: DataFrame,
    write_fn: BatchWriter,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `start_stream` with the target table's name and checkpoint location."""
    return start_stream(
        stream_df, write_fn, table.name, table.checkpoint, trigger, output_mode
    )


def _skip_replayed_batches(
    table: Table | KeyedTable, write_fn: BatchWriter
) -> BatchWriter:
    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_id)

    return write_once


def _with_rebalance(write_fn: BatchWriter) -> BatchWriter:
    """Rebalance each batch before writing to avoid one small output file per input file or state partition."""
    return lambda batch_df, batch_id: write_fn(batch_df.hint("rebalance"), batch_id)


def append_to(
    table: Table,
    stream_df: DataFrame,
    trigger: str,
    output_mode: str = "append",
    rebalance: bool = True,
) -> StreamingQuery:
    """Append the stream's rows to `table`. Map-only streams over well-sized files can disable `rebalance`."""
    table.create(stream_df.schema)
    write_fn = _with_rebalance(table.append) if rebalance else table.append
    return for_each_batch(
        table, stream_df, _skip_replayed_batches(table, write_fn), trigger, output_mode
    )


def upsert_into(table: KeyedTable, agg_df: DataFrame, trigger: str) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into `table`."""
    table.create(agg_df.schema)
    return for_each_batch(
        table,
        agg_df,
        _skip_replayed_batches(table, _with_rebalance(table.upsert)),
        trigger,
        "update",
    )


def reduce_into(
    table: KeyedTable,
    stream_df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    trigger: str,
) -> StreamingQuery:
    """Incrementally aggregate the stream into a small `table`, writing only the keys present in each batch.

    `agg_fn` must be able to re-aggregate its own output, like a sum: it is applied to each batch, then to the
    union of that result and the stored rows.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            agg_fn(batch_df),
            lambda stored, incoming: agg_fn(stored.unionByName(incoming)),
            batch_id,
        )

    table.create(agg_fn(stream_df).schema)
    return for_each_batch(
        table, stream_df, _skip_replayed_batches(table, merge_batch), trigger, "update"
    )


def first_seen(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    Each batch gets a unique tag, and a row is new if all its occurrences share the same tag. Tags are salted per run
    and only compared for equality, so clock changes across restarts do not affect the result.
    """
    batch_tag = xxhash64(lit(uuid.uuid4().hex), current_timestamp())
    grouped = stream_df.withColumn("_tag", batch_tag).groupBy(*stream_df.columns)
    return (
        grouped.agg((F.min("_tag") == F.max("_tag")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
