"""Small-file compaction: copy bronze webhooks into a few large files for rebuilds and reports to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from bookyield.functions.times import instant, format_year_month, utc_date
from bookyield.operators.keys import count_differences
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.compacted import get_file_coverage

# A source file is a hot key only if it accounts for more than 1/N of all rows, so there are fewer than N hot keys.
_HOT_KEY_DIVISOR = 1000


class CompactionError(RuntimeError):
    """The compacted table does not contain every source file exactly once with the correct `copies` count."""


def _combine_copies(df: DataFrame) -> DataFrame:
    """Merge duplicate rows and sum their `copies`. The hash precedes the file name because it sorts faster."""
    keys = ["arrival_month", "bucket", "name_hash", "source_file"]
    other_columns = (
        any_value(name).alias(name)
        for name in df.columns
        if name not in [*keys, "copies"]
    )
    return (
        df.groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), *other_columns)
        .select(*df.columns)
    )


def _repartition_by_month(
    dated_webhooks: DataFrame, source_counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Deduplicate by source file and shuffle once into per-month hash buckets, one per output file.

    Duplicates share a bucket and are merged there. Hot keys are pre-aggregated to avoid skewing their bucket.
    """
    month_stats = (
        source_counts.groupBy("arrival_month")
        .agg(count("*"), F.sum("copies"))
        .collect()
    )
    bucket_count = lit(1)
    for month, file_count, _ in month_stats:
        bucket_count = when(
            col("arrival_month") == month, -(-file_count // rows_per_file)
        ).otherwise(bucket_count)
    name_hash = xxhash64("source_file")
    bucketed = dated_webhooks.withColumns(
        {
            "name_hash": name_hash,
            "bucket": pmod(name_hash, bucket_count),
            "copies": lit(1),
        }
    )

    hot_key_threshold = max(
        sum(row_count for _, _, row_count in month_stats) // _HOT_KEY_DIVISOR,
        rows_per_file // 10,
    )
    if hot_keys := [
        row.source_file
        for row in source_counts.filter(col("copies") > hot_key_threshold).collect()
    ]:
        is_hot_key = col("source_file").isin(hot_keys)
        bucketed = bucketed.filter(~is_hot_key).union(
            _combine_copies(bucketed.filter(is_hot_key))
        )
    return _combine_copies(bucketed.repartition("arrival_month", "bucket")).drop(
        "name_hash", "bucket"
    )


def compact_webhooks(
    warehouse: Warehouse, raw_webhooks: DataFrame, rows_per_file: int = 500_000
) -> DataFrame:
    """Compact bronze webhooks into a few large files per `arrival_month` and return the compacted table.

    The output has one row per source file, with its bronze row count in `copies`, and records which part of bronze
    it covers. The input is not modified, and the output is published only after validation against the input.
    """
    month = coalesce(
        format_year_month(utc_date(instant(col("s3_last_modified")))), lit("unknown")
    )
    dated_webhooks = raw_webhooks.withColumn("arrival_month", month)
    source_counts = materialize(
        dated_webhooks.groupBy("arrival_month", "source_file").agg(
            count("*").alias("copies")
        )
    )

    def verify(written_df: DataFrame) -> None:
        if mismatch_count := count_differences(
            source_counts, written_df.select(*source_counts.columns)
        ):
            raise CompactionError(
                f"{mismatch_count} source files are missing, repeated or unknown after compaction."
            )

    coverage_columns = {
        name: lit(value) for name, value in get_file_coverage(raw_webhooks).items()
    }
    table = warehouse.table(layout.COMPACTED_WEBHOOKS)
    table.replace(
        _repartition_by_month(dated_webhooks, source_counts, rows_per_file).withColumns(
            coverage_columns
        ),
        verify=verify,
    )
    return table.read()


def monthly_volume(compacted: DataFrame) -> DataFrame:
    """Return the row count, distinct account count and JSON size in bytes per month of compacted webhooks."""
    return compacted.groupBy("arrival_month").agg(
        count("*").alias("webhooks"),
        count_distinct("account_id").alias("accounts"),
        F.sum(octet_length("raw_json")).alias("text_bytes"),
    )
