"""Read bronze webhooks from the compacted table, plus any batches ingested since compaction."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, regexp_extract, sequence

from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse

_BATCH_PATH_PATTERN = r"/batch-(\d+)/[^/]+$"
# Duplicates are restored with two explodes, so array length is bounded by the chunk size or the number of chunks.
_COPIES_PER_CHUNK = 100_000


def get_file_coverage(raw_webhooks_df: DataFrame) -> dict[str, int | str]:
    """Summarize the input files as the highest ingest batch ID (`last_batch`) and a hash of the rest (`other_files`)."""
    matches_by_path = {
        path: re.search(_BATCH_PATH_PATTERN, path)
        for path in raw_webhooks_df.inputFiles()
    }
    other_paths = sorted(
        {
            path[: match.start()] if match else path
            for path, match in matches_by_path.items()
        }
    )
    last_batch = max(
        (int(match[1]) for match in matches_by_path.values() if match), default=-1
    )
    return {
        "last_batch": last_batch,
        "other_files": hashlib.sha256("\n".join(other_paths).encode()).hexdigest(),
    }


def read_stored_webhooks(warehouse: Warehouse) -> DataFrame:
    """Return the exact rows of the bronze table, including duplicates, reading as few files as possible.

    The compacted table is used as long as the only changes to bronze since compaction are new ingest batches.
    """
    raw_df = warehouse.table(layout.RAW_WEBHOOKS).read()
    compacted_table = warehouse.table(layout.COMPACTED_WEBHOOKS)
    if not compacted_table.exists():
        return raw_df
    compacted_df = compacted_table.read()
    coverage = compacted_df.select("last_batch", "other_files").first()
    if not coverage or coverage.other_files != get_file_coverage(raw_df)["other_files"]:
        return raw_df

    copies = col("copies")
    chunk_size = lit(_COPIES_PER_CHUNK)
    chunked_df = compacted_df.withColumn(
        "done", explode(sequence(lit(0), copies - 1, chunk_size))
    )
    restored_df = chunked_df.withColumn(
        "copy", explode(sequence(lit(1), least(copies - col("done"), chunk_size)))
    )
    # File path predicates are evaluated during listing, so files from earlier batches are pruned without being opened.
    is_new_batch = (
        regexp_extract("_metadata.file_path", _BATCH_PATH_PATTERN, 1).try_cast("bigint")
        > coverage.last_batch
    )
    return restored_df.select(*raw_df.columns).union(raw_df.filter(is_new_batch))
