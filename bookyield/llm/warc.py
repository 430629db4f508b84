"""Read and write web pages as dictionary-compressed WARC files with deduplicated payloads."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from bookyield.llm import files, warc_format
from bookyield.llm.frames import sample_texts, checkpoint_and_cleanup, text_or_empty
from bookyield.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    Record,
    header_block,
    payload_digest,
    read_fields,
)
from bookyield.llm.workers import BLOCK_BYTES, Columns, map_batches
from bookyield.operators.keys import skew_safe_join, filter_by_keys

INDEX_DIR = "index"

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_ROW_BYTES = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication, compression and file size settings for WARC output."""

    # Payloads smaller than this are not deduplicated.
    min_revisit_bytes: int = 0
    # Maximum total HTML size of the pages sampled for dictionary training.
    sample_bytes: int = 8 << 20
    dictionary_bytes: int = 110 << 10
    level: int = 6
    # Roll over to a new file once the current one reaches this size.
    file_bytes: int = 1 << 30


def _target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding characters that are unsafe in a header line."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_warcinfo_record(file_name: str, warc_date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, warc_date),
        "WARC-Date": warc_date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return Record(fields, b"software: bookyield\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, warc_date: str) -> Record:
    """Build a response record, or a revisit record with only the HTTP headers if the page has an `original`."""
    payload = page["text"].encode()
    original = page.get("original")
    digest = payload_digest(payload)
    http_headers = header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return Record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, warc_date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_headers)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, linking each duplicate to the highest-ID page with the same payload (null for other pages)."""
    page_ref = struct("page_id", "url")
    hashed_pages = pages.withColumn("content", unhex(sha2("text", 256)))
    duplicate_groups = (
        hashed_pages.filter(octet_length("text") >= min_revisit_bytes)
        .select("content", page_ref.alias("page"))
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    original = when(col("original") != page_ref, col("original"))
    return skew_safe_join(hashed_pages, duplicate_groups, ["content"], "left").select(
        *pages.columns, original.alias("original")
    )


def _iter_column_blocks(rows: Iterator[dict]) -> Iterator[Columns]:
    """Buffer rows and yield them as columnar blocks of about `BLOCK_BYTES`."""
    for first_row in rows:
        buffer, buffer_bytes = [], 0
        for row in chain([first_row], rows):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes
                + _ROW_BYTES
                + len(row.get("payload") or b"")
            ) >= BLOCK_BYTES:
                break
        yield {name: [row[name] for row in buffer] for name in first_row}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per row (page_id, url, html) to `.warc.zst` files in a new directory.

    Payloads are deduplicated: the page with the largest `page_id`, then `url`, is written as a response and its
    duplicates as revisit records. Every file starts with the same dictionary, trained on a bounded sample of the
    records. The `index` table is written last and stores each record's file, offset and length.

    A null `html` becomes an empty payload, and a null or empty `url` becomes `about:blank`. Spaces, control
    characters and non-ASCII characters in a `url` are percent-encoded. A null `page_id` sorts first. Duplicate rows
    produce identical records, empty input produces no archives, and other columns are ignored.
    """
    output_dir = files.create_output_dir(pages.sparkSession, output_dir)
    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").alias("text"),
    )
    sample_records = [
        _build_page_record(row.asDict(), warc_date)
        for row in sample_texts(pages, settings.sample_bytes).collect()
    ]
    training_samples = sorted(
        map(bytes, [*sample_records, _build_warcinfo_record("", warc_date)])
    )
    dictionary = warc_format.train_dictionary(
        training_samples, settings.dictionary_bytes, settings.level
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_number, first_row in enumerate(rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_number:05d}.warc.zst"
            )
            with files.publishing(f"{output_dir}/{file_name}") as sink:
                writer = ArchiveWriter(sink, dictionary, settings.level)
                writer.write(_build_warcinfo_record(file_name, warc_date))
                for page in chain([first_row], rows):
                    offset, length = writer.write(_build_page_record(page, warc_date))
                    yield {
                        "page_id": page["page_id"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    if writer.size >= settings.file_bytes:
                        break

    # Sort within partitions so that a retried task writes identical files.
    sorted_pages = _with_originals(
        pages, settings.min_revisit_bytes
    ).sortWithinPartitions(*pages.columns)
    map_batches(
        sorted_pages,
        lambda batches: _iter_column_blocks(write_partition(batches)),
        _INDEX_SCHEMA,
    ).write.parquet(f"{output_dir}/{INDEX_DIR}")


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_capture(record: Record) -> dict:
    fields = record.fields
    http_message = io.BytesIO(record.block)
    http_message.readline()
    content_length = _parse_int(read_fields(http_message).get("content-length"))
    algorithm, _, digest_value = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        digest_value if algorithm == "sha1" and len(digest_value) == 32 else None
    )
    payload = http_message.read() if fields["warc-type"] == "response" else None
    digest = expected_digest if payload is None else payload_digest(payload)
    if expected_digest not in (None, digest):
        raise ValueError(
            f"The payload of record {fields.get('warc-record-id')} does not match its digest."
        )
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _read_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with files.open_file(path) as source:
            for record in ArchiveReader(source):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield _parse_capture(record)


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream a directory's `.warc.zst` files and return one row per response or revisit. No index is required.

    A revisit row has the size and digest of the full payload, the original `page_id` in `refers_to`, and a null
    `payload`. A truncated file, an invalid checksum or a payload digest mismatch fails the job.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(archive_dir)
        .select("path")
    )
    return map_batches(
        paths,
        lambda batches: _iter_column_blocks(_read_captures(batches)),
        _CAPTURE_SCHEMA,
    )


def _read_indexed_records(page_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for `page_ids` at their indexed offsets, loading each file's dictionary once."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_name, file_entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with files.open_file(f"{archive_dir}/{file_name}") as source:
                reader = ArchiveReader(source)
                yield from (
                    _parse_capture(reader.record_at(entry["offset"], entry["length"]))
                    for entry in file_entries
                )

    index = page_ids.sparkSession.read.parquet(f"{archive_dir}/{INDEX_DIR}")
    entries = checkpoint_and_cleanup(
        filter_by_keys(index, checkpoint_and_cleanup(page_ids.distinct()))
    )
    # Index entries are much smaller than their records, so Spark would otherwise choose too few partitions.
    partitioned_entries = entries.repartition(
        max(entries.select("file").distinct().count(), 1), "file"
    )
    sorted_entries = partitioned_entries.sortWithinPartitions("file", "offset")
    return map_batches(
        sorted_entries,
        lambda batches: _iter_column_blocks(read_partition(batches)),
        _CAPTURE_SCHEMA,
    )


def fetch_pages(page_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Look up the `read_archives` rows for each `page_id`, filling in revisit payloads from their responses.

    Only the required frames are decompressed. Duplicate IDs are fetched once, null or unknown IDs return no rows,
    and other columns in `page_ids` are ignored.
    """
    archive_dir = files.qualify_path(page_ids.sparkSession, archive_dir)
    join_keys = ["refers_to", "payload_digest"]
    records = checkpoint_and_cleanup(
        _read_indexed_records(
            page_ids.select(col("page_id").cast("bigint")), archive_dir
        )
    )
    responses = _read_indexed_records(
        records.select(col("refers_to").alias("page_id")), archive_dir
    ).dropna(subset=["payload"])
    originals = (
        responses.select("page_id", "payload_digest", "payload")
        .toDF(*join_keys, "original")
        .dropDuplicates(join_keys)
    )
    resolved_records = skew_safe_join(records, originals, join_keys, "left").withColumn(
        "payload", coalesce("payload", "original")
    )
    return resolved_records.select(*records.columns)
