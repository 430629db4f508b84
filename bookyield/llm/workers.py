"""Run this package's vectorized functions on the executors in size-bounded blocks of rows."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from bookyield.llm.arrays import iter_block_slices
from bookyield.llm.frames import unique_column_name
from bookyield.session import get_checkpoint_dir
from bookyield.sinks.folders import Folder

# Bytes of text per vectorized call. Working memory is a few dozen times this size or the longest text, if larger.
BLOCK_BYTES = 2 << 20
# Size limit for the Arrow batches that Spark sends to Python workers.
BATCH_BYTES = 8 << 20

Columns = Mapping[str, pa.Array | np.ndarray | list]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    archive = io.BytesIO()
    pending = [("bookyield", resources.files("bookyield"))]
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    shared_dir = Folder.at(spark, get_checkpoint_dir(spark))
    spark.sparkContext.addPyFile(
        shared_dir.put(f"bookyield-{uuid.uuid4().hex}.zip", archive.getvalue())
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_package(spark)
        _prepared_contexts.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert `columns` to a record batch, casting to the types in `schema`."""

    def to_arrow_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    schema: pa.Schema,
    block: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to `input_cols` as an Arrow UDF and add its output columns, replacing any of the same name.

    Only `input_cols` are sent to Python. The first must be a non-null string or list column; `func` receives about
    `block` bytes or elements of it per call.
    """
    prepare_workers(df.sparkSession)

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for block_slice in iter_block_slices(arrays[0], block):
                yield _to_record_batch(
                    func(*(array[block_slice] for array in arrays)), schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on an output column does not make Spark evaluate it twice.
    block_udf = arrow_udf(
        apply_in_blocks, from_arrow_schema(schema)
    ).asNondeterministic()
    temp_col = unique_column_name(df, *schema.names)
    output_cols = {field: col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, block_udf(struct(*input_cols)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in func(batches)
        ),
        from_arrow_schema(schema),
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, block: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about `block` bytes or elements of the non-null `column`."""
    for batch in batches:
        for block_slice in iter_block_slices(batch[column], block):
            yield batch[block_slice]


def map_blocks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each block of rows, sizing the blocks by the non-null `column`."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), schema)),
        from_arrow_schema(schema),
    )
