"""Readers for folders of small files: the webhook landing folder and spend feed mirrors.

The readers return the same schema as the matching input tables, so every job can run on either source. A landing
folder may have subfolders as long as file names stay unique; an `account_id=<number>` subfolder sets the account
of its files. Files are read as raw bytes regardless of extension. Spark skips names that start with a dot or an
underscore, which mark incomplete uploads, and is configured to skip unreadable files so that they never block
ingestion; `find_uningested_files` reports both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from bookyield.operators.keys import skew_safe_join
from bookyield.operators.reuse import materialize
from bookyield.session import expected_cores
from bookyield.sinks.folders import Folder, to_arrow_uri
from bookyield.sources.manifests import MANIFEST_NAME, create_runs

# By default Spark ignores files over a week older than the newest one, but late-arriving files must be ingested.
UNLIMITED_FILE_AGE = "36500d"

_STATUS_OK = 200
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
}


def _file_name() -> Column:
    """Return the decoded name of a row's source file; Spark reports it percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _to_webhook_files(files: DataFrame, account_id: int | None) -> DataFrame:
    path_account_id = regexp_extract(
        "_metadata.file_path", r"/account_id=(\d{1,18})/", 1
    )
    return files.filter(col("length") > 0).select(
        _file_name().alias("file_name"),
        col("content").cast("string"),
        col("_metadata.file_modification_time").alias("last_modified"),
        when(path_account_id != "", path_account_id.cast("bigint"))
        .otherwise(account_id)
        .alias("account_id"),
    )


def read_files(
    spark: SparkSession, folder: str, account_id: int | None = None
) -> DataFrame:
    """Read the full text of each non-empty file under `folder` as one row with the `webhook_files` schema.

    `account_id` is the default for files outside any account subfolder.
    """
    return _to_webhook_files(
        spark.read.load(folder, "binaryFile", **_READ_OPTIONS), account_id
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    account_id: int | None = None,
    files_per_batch: int = 100_000,
    max_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Return the streaming equivalent of `read_files`, which processes each path once.

    The stream tracks every path newer than `max_age`; lower it if there is a known bound on how late files arrive.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=max_age
    )
    return _to_webhook_files(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS),
        account_id,
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under `folder` with schema inference, for exploring unfamiliar documents."""
    return spark.read.json(folder, multiLine=True, recursiveFileLookup=True)


def _walk(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative `path`, `file_name` and `size_bytes` of every file under `folder`.

    Spark's readers skip empty and hidden files, so the tasks list the folders directly, breadth-first.
    """
    uri = to_arrow_uri(Folder.at(spark, folder).path)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(fs.FileSelector(root + parent)):
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                paths = [f"{parent}/{entry.base_name}" for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch(
                    {"path": paths, "size_bytes": sizes, "is_folder": is_folder}
                )

    levels = []
    parents = spark.sql("SELECT '' AS path")
    while not levels or not parents.isEmpty():
        levels.append(
            materialize(
                parents.mapInArrow(
                    list_folders, "path string, size_bytes long, is_folder boolean"
                )
            )
        )
        parents = (
            levels[-1].filter("is_folder").repartition(expected_cores(spark), "path")
        )
    files = reduce(DataFrame.union, levels).filter(~col("is_folder"))
    return files.select(
        "path", substring_index("path", "/", -1).alias("file_name"), "size_bytes"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and size of each file under `folder`, including empty and hidden files, without opening them."""
    return _walk(spark, folder).drop("path")


def find_uningested_files(folder: str, raw_webhooks: DataFrame) -> DataFrame:
    """Return the non-empty files under `folder` missing from bronze, with a `reason` of hidden_name or unread.

    A file is unread if it was unreadable or arrived after the last trigger.
    """
    files = _walk(raw_webhooks.sparkSession, folder).filter(col("size_bytes") > 0)
    ingested = raw_webhooks.select(col("source_file").alias("file_name")).distinct()
    reason = when(col("path").rlike("/[._]"), "hidden_name").otherwise("unread")
    return skew_safe_join(files, ingested, ["file_name"], "left_anti").select(
        "path", "size_bytes", reason.alias("reason")
    )


def file_sizes(files: DataFrame) -> DataFrame:
    """Return the name and size in bytes of each file in `webhook_files`, including empty files."""
    return files.select(
        "file_name", octet_length("content").cast("bigint").alias("size_bytes")
    )


def read_feed_mirror(
    spark: SparkSession,
    folder: str,
    base_url: str,
    account_id: int,
    run_at: datetime,
    manifest_name: str = MANIFEST_NAME,
) -> tuple[DataFrame, DataFrame]:
    """Read a folder that mirrors the feed at `base_url`, such as the feed's bucket or a copy of it.

    Returns one ingest run with the `spend_manifests` schema and the files with the `spend_files` schema. A missing
    manifest is treated as a request with no response, so the run falls back to generated file names.
    """
    responses = spark.read.text(folder, wholetext=True).select(
        concat(lit(base_url), _file_name()).alias("file_url"),
        lit(_STATUS_OK).alias("http_status"),
        col("value").alias("content"),
    )
    manifest = spark.read.text(folder, wholetext=True, pathGlobFilter=manifest_name)
    feed = manifest.agg(F.max("value").alias("manifest_json")).select(
        lit(account_id).cast("bigint").alias("account_id"),
        lit(base_url).alias("base_url"),
        when(col("manifest_json").isNotNull(), _STATUS_OK).alias("http_status"),
        "manifest_json",
    )
    return create_runs(feed, run_at), responses
