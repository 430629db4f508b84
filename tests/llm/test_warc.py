import base64
import hashlib
import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from bookyield.llm import warc
from bookyield.llm.warc_format import ArchiveReader, Record, train_dictionary
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    values_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)

CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def archive(spark, output_dir, rows, **settings):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    pages_df = with_conflicting_columns(pages_df, "text", "original")
    warc.write_archives(
        pages_df, str(output_dir), CAPTURED_AT, warc.ArchiveSettings(**settings)
    )
    return warc.read_archives(spark, str(output_dir))


def generate_pages(count: int) -> list[tuple]:
    menu = generate_text("menu", 150)
    return [
        (
            n,
            f"https://example.org/{n}",
            f"<nav>{menu}</nav><p>{generate_text(n, 30)}</p>",
        )
        for n in range(count)
    ]


def test_edge_case_and_large_payloads_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 500_000),
    ]
    records_df = archive(
        spark,
        tmp_path / "a b%41",
        [(n, "http://example.org/", text) for n, text in enumerate(texts)],
    )
    payloads = [text.encode() for text in texts]
    expected = [
        (n, p, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        for n, p in enumerate(payloads)
    ]
    assert_same_rows(
        records_df.select("page_id", "payload", "payload_bytes", "payload_digest"),
        expected,
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    rows = [
        (1, "u1", "é"),
        (7, None, "é"),
        (None, "a b\r\nX: é", "é"),
        (2, "u2", None),
        (3, "u3", ""),
    ]
    rows += [(4, "u4", "own")] * 2
    records_df = archive(spark, tmp_path, rows).select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes"
    )
    expected = [
        (1, "u1", "revisit", 7, 2),
        (7, "about:blank", "response", None, 2),
        (None, "a%20b%0D%0AX:%20%C3%A9", "revisit", 7, 2),
        (2, "u2", "revisit", 3, 0),
        (3, "u3", "response", None, 0),
        *[(4, "u4", "response", None, 3)] * 2,
    ]
    assert_same_rows(records_df, expected)
    readers = [
        ArchiveReader(io.BytesIO(path.read_bytes())) for path in tmp_path.glob("*.zst")
    ]
    headers = [record.fields for reader in readers for record in reader]
    response_ids = {
        fields["warc-record-id"]
        for fields in headers
        if fields["warc-type"] == "response"
    }
    assert {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    } < response_ids


def test_duplicates_below_min_revisit_bytes_are_stored_in_full(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    record_types = values_sorted_by_id(
        archive(spark, tmp_path, rows, min_revisit_bytes=3), "record_type", "page_id"
    )
    assert record_types == ["response", "response", "revisit", "response"]


def test_records_are_independent_frames_compressed_with_shared_dictionary(
    spark, tmp_path
):
    rows = generate_pages(300)
    assert archive(spark, tmp_path, rows, file_bytes=30_000).count() == 300
    index = spark.read.parquet(str(tmp_path / warc.INDEX_DIR)).collect()
    assert len({entry.file for entry in index}) > 2 and len(index) == 300
    for entry in index[::20]:
        content = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            rows[entry.page_id][2].encode() + b"\r\n\r\n"
        )
        assert len(frame) < len(zstandard.compress(record, 6)) / 2
        fetched_record = ArchiveReader(io.BytesIO(content)).record_at(
            entry.offset, entry.length
        )
        assert fetched_record.fields["page-id"] == str(entry.page_id)


def test_fetches_requested_pages_despite_unrelated_corrupt_frame(spark, tmp_path):
    rows = generate_pages(60)
    rows += [(-1, "copy", rows[40][2]), (-2, "blank", None), *[(99, "blank", "")] * 2]
    archive(spark, tmp_path, rows, file_bytes=8000)
    # Simulate corruption by zeroing the frame of a page that is not requested.
    corrupt_entry = (
        spark.read.parquet(str(tmp_path / warc.INDEX_DIR)).filter("page_id = 4").first()
    )
    with open(tmp_path / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset)
        file.write(bytes(corrupt_entry.length))

    requested_df = spark.createDataFrame(
        [(n,) for n in (3, 5, 5, 59, -1, -2, 1000, None)], "page_id long"
    )
    fetched_df = warc.fetch_pages(
        with_conflicting_columns(requested_df, "file", "payload"), str(tmp_path)
    )
    expected = [(n, None, rows[n][2].encode()) for n in (3, 5, 59)] + [
        (-1, 40, rows[40][2].encode()),
        (-2, 99, b""),
    ]
    assert_same_rows(fetched_df.select("page_id", "refers_to", "payload"), expected)
    assert warc.fetch_pages(requested_df.limit(0), str(tmp_path)).collect() == []


def test_reads_file_without_dictionary_and_rejects_truncated_file():
    content = zstandard.compress(bytes(Record({"WARC-Type": "resource"}, b"body"))) * 2
    assert (
        list(ArchiveReader(io.BytesIO(content)))
        == [Record({"warc-type": "resource"}, b"body")] * 2
    )
    with pytest.raises(ValueError, match="cut short"):
        list(ArchiveReader(io.BytesIO(content[:-3])))


def test_trains_dictionary_from_single_short_record():
    assert zstandard.ZstdCompressionDict(
        train_dictionary([bytes(Record({}, b"x"))], 1 << 16, 3)
    ).dict_id()
