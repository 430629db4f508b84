"""Ingest files from the landing folder into the bronze webhook table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from bookyield.functions.times import format_utc_timestamp
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.streaming.runner import EVERY_MINUTE, append_to


def to_bronze_rows(files: DataFrame, record_arrival: bool = False) -> DataFrame:
    """Convert non-empty landing files to bronze rows without modifying or validating their content.

    File size and arrival time are null unless `record_arrival` is set; the delivery lag report needs them.
    """
    should_record = lit(record_arrival)
    return files.filter(col("content") != "").select(
        col("content").alias("raw_json"),
        col("file_name").alias("source_file"),
        when(should_record, octet_length("content").cast("bigint")).alias(
            "file_size_bytes"
        ),
        when(should_record, format_utc_timestamp(col("last_modified"))).alias(
            "s3_last_modified"
        ),
        "account_id",
    )


def ingest_webhooks(
    warehouse: Warehouse,
    files: DataFrame,
    trigger: str = EVERY_MINUTE,
    record_arrival: bool = False,
) -> StreamingQuery:
    """Append a stream of landing files to bronze, exactly once per file across restarts.

    Spark's built-in file sink is not used, because its metadata log would hide the imported history from readers.
    """
    return append_to(
        warehouse.table(layout.RAW_WEBHOOKS),
        to_bronze_rows(files, record_arrival),
        trigger,
    )
