"""Caching and checkpointing helpers for reusing DataFrames, tolerant of executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, count_if, lit

from bookyield.session import get_checkpoint_dir

_ROWS_PER_TASK = 100_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def compute_aggregates(rows: DataFrame, **aggregates: Column) -> Row:
    """Compute the named aggregates over all of `rows` and collect them as a single Row."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).collect()[
        0
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_iteration(
    rows: DataFrame, count_condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize one iteration's result and return it with the number of rows matching `count_condition`.

    A checkpoint inherits Spark's size estimate, which every join multiplies: after a dozen iterations it has
    millions of digits and query planning stalls. Caching and counting first replaces the estimate with the actual
    size, and allows coalescing to as many partitions as the remaining rows need.
    """
    with cached(rows):
        total_count, matching_count = compute_aggregates(
            rows, total=count("*"), counted=count_if(lit(count_condition))
        )
        return (
            materialize(rows.coalesce(total_count // _ROWS_PER_TASK + 1)),
            matching_count,
        )
