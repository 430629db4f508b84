"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and batch replays."""

import os
import time
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds
from bookyield.plans import current_state
from bookyield.sinks import layout
from bookyield.sinks.tables import Table
from bookyield.sources import landing
from bookyield.sources.inputs import Inputs
from bookyield.sources.webhooks import CANCELED
from bookyield.streaming import live_tables
from bookyield.streaming.ingest import ingest_webhooks
from bookyield.streaming.launch import start_live_table
from bookyield.streaming.runner import AVAILABLE_NOW
from tests.builders import (
    add_rows,
    document,
    download,
    make_spend_line,
    make_webhook_rows,
    write_inputs,
)
from tests.comparison import assert_same_rows, rows_of

# Maps each live table to the reference SQL statement its rows must match.
STATEMENTS = {
    "parsed_webhooks": "stream_parsed_webhooks",
    "webhook_quarantine": "webhook_quarantine",
    "spend_quarantine": "spend_quarantine",
    "booking_state": "booking_state_merge",
    "current_spend": "spend_current_upsert",
    "unique_bookings": "stream_unique_bookings",
    "live_daily_calls": "gold_daily_calls_by_source",
    "live_cost_per_booking": "gold_cost_per_booking_by_channel",
    "booking_rate": "stream_booking_rate",
    "cancellation_matches": "stream_cancellation_match",
    "invitee_sessions": "stream_invitee_sessions",
    "meeting_seats": "stream_meeting_seats",
}

# Columns stored in a table but not returned by its reference SQL statement.
EXTRA_STORED_COLUMNS = {
    "booking_state": current_state.TIE_BREAKERS,
    "webhook_quarantine": ["raw_json"],
    "spend_quarantine": ["raw_text"],
}


def crash_before_checkpoint_commit(monkeypatch, run_stream) -> None:
    """Fail a stream after a batch is written to its table but before the checkpoint is committed."""
    append = Table.append

    def append_then_fail(table, rows, batch=None):
        append(table, rows, batch)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append", append_then_fail)
        run_stream()


def test_late_event_merges_two_stored_sessions(spark, warehouse, tmp_path):
    def make_event(time_of_day: str, **kwargs) -> str:
        return document(
            "u", at=f"2025-03-01T{time_of_day}Z", email="ann@mail.example", **kwargs
        )

    def refresh_sessions() -> list[tuple]:
        live_table = live_tables.invitee_sessions(
            warehouse, inputs.stream("raw_webhooks"), AVAILABLE_NOW
        )
        return rows_of(live_table.read().select("creations", "cancellations"))

    initial_rows = make_webhook_rows(
        make_event("10:00:00"), make_event("11:00:00"), make_event("11:30:00.000001")
    )
    inputs = Inputs(spark, write_inputs(tmp_path, raw_webhooks=initial_rows))
    assert refresh_sessions() == [(1, 0), (1, 0), (1, 0)]
    add_rows(
        tmp_path,
        "raw_webhooks",
        make_webhook_rows(make_event("10:30:00", event=CANCELED), prefix="late"),
    )
    assert refresh_sessions() == [(1, 0), (2, 1)]


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())


def test_landing_files_are_ingested_exactly_once_and_unchanged(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest() -> list[tuple]:
        ingest_webhooks(
            warehouse,
            landing.stream_files(spark, str(tmp_path), 7, files_per_batch=3),
            AVAILABLE_NOW,
        )
        return rows_of(warehouse.table(layout.RAW_WEBHOOKS).read())

    def make_expected_rows(files: dict[str, str]) -> list[tuple]:
        return rows_of([(text, name, None, None, 7) for name, text in files.items()])

    assert ingest() == []
    initial_files = {
        "a.json": '{\r\n "text": "é€"\n}\n',
        "b c+d%20.json": "﻿<p>",
        "same.json": "{}",
        "twin.json": "{}",
    }
    write_landing_files(tmp_path, initial_files | {"empty.json": ""})
    assert ingest() == make_expected_rows(initial_files)

    new_files = {"new.json": " ", "delayed.json": "[]"}
    write_landing_files(tmp_path, new_files | {"a.json": "rewritten"})
    one_year_ago = time.time() - 365 * 86_400
    os.utime(tmp_path / "delayed.json", (one_year_ago, one_year_ago))
    crash_before_checkpoint_commit(monkeypatch, ingest)
    assert ingest() == make_expected_rows(initial_files | new_files)
    assert ingest() == make_expected_rows(initial_files | new_files)


def test_landing_rows_with_any_file_name_are_ingested_once_across_restart(
    spark, warehouse, tmp_path, monkeypatch
):
    def add_and_ingest(*file_names: str) -> None:
        add_rows(
            tmp_path,
            "webhook_files",
            [{"file_name": name, "content": name} for name in file_names],
        )
        ingest_webhooks(
            warehouse,
            Inputs(spark, str(tmp_path)).stream("webhook_files"),
            AVAILABLE_NOW,
        )

    names = [".b.json", "2025-04-26T10:00:00.json", "_a.json", "c.json.gz"]
    crash_before_checkpoint_commit(monkeypatch, lambda: add_and_ingest(*names[::2]))
    add_and_ingest(*names[1::2], "")
    bronze = warehouse.table(layout.RAW_WEBHOOKS).read()
    assert rows_of(bronze) == [(name, name, None, None, None) for name in names]


def test_unreadable_file_is_reported_without_blocking_ingestion(
    spark, warehouse, tmp_path
):
    # Simulate disk corruption with a checksum file that does not match its data.
    (tmp_path / ".damaged.json.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + bytes(4)
    )
    write_landing_files(
        tmp_path,
        {
            "damaged.json": "{}",
            "plain.json.gz": "{}",
            "z.json": "[]",
            "_upload.json": "{",
            "empty.json": "",
        },
    )
    ingest_webhooks(
        warehouse, landing.stream_files(spark, str(tmp_path), 7), AVAILABLE_NOW
    )
    bronze = warehouse.table(layout.RAW_WEBHOOKS).read()
    assert rows_of(bronze.select("source_file", "raw_json")) == [
        ("plain.json.gz", "{}"),
        ("z.json", "[]"),
    ]
    assert rows_of(landing.find_uningested_files(str(tmp_path), bronze)) == [
        ("/.damaged.json.crc", 12, "hidden_name"),
        ("/_upload.json", 1, "hidden_name"),
        ("/damaged.json", 2, "unread"),
    ]


def test_meeting_seats_are_independent_of_wall_clock_after_restart(
    spark, warehouse, tmp_path, monkeypatch
):
    batches = [
        [document("a"), document("b")],
        [document("a")],
        [document("a", CANCELED)],
    ]
    for seconds, payloads in zip([30, 30, 10], batches):
        monkeypatch.setattr(
            F,
            "current_timestamp",
            lambda seconds=seconds: timestamp_seconds(lit(seconds)),
        )
        add_rows(tmp_path, "raw_webhooks", make_webhook_rows(*payloads))
        live_table = live_tables.meeting_seats(
            warehouse,
            Inputs(spark, str(tmp_path)).stream("raw_webhooks"),
            AVAILABLE_NOW,
        )
    assert rows_of(live_table.read()) == [("meeting/1", 2, 1, 1)]


@pytest.mark.parametrize(
    "name", ["booking_state", "current_spend", "invitee_sessions", "meeting_seats"]
)
def test_batch_writes_only_changes_without_reading_stored_rows(
    spark, warehouse, tmp_path, monkeypatch, name
):
    def add_input_rows(*days: int) -> None:
        payloads = [
            document(
                f"u{day}", at=f"2025-03-{day}T10:00:00Z", email="none@mail.example"
            )
            for day in days
        ]
        add_rows(
            tmp_path, "raw_webhooks", make_webhook_rows(*payloads, prefix=str(days[0]))
        )
        add_rows(
            tmp_path,
            "raw_campaign_data",
            [download(str(day), "t", [make_spend_line(day)]) for day in days],
        )

    monkeypatch.setattr(Inputs, "output", lambda _: warehouse)
    inputs = Inputs(spark, write_inputs(tmp_path))
    add_input_rows(*range(10, 30))
    table = start_live_table(inputs, name, AVAILABLE_NOW).table
    stored_files = table.changes.read().inputFiles()
    initial_count = table.changes.read().count()

    # Temporarily corrupt the stored files so that reading any of them fails the batch.
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlsplit(uri).path) for uri in stored_files)
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    add_input_rows(30)
    start_live_table(inputs, name, AVAILABLE_NOW)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert table.changes.read().count() == initial_count + 1
    assert_same_rows(warehouse.stored_tables()[name], table.read())


def test_running_stream_ingests_new_files_and_records_arrival_metadata(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = landing.stream_files(spark, str(landing_dir))
    stream = ingest_webhooks(warehouse, files, "100 milliseconds", record_arrival=True)
    try:
        write_landing_files(tmp_path, {"a.json": "é€"})
        os.utime(tmp_path / "a.json", (86_400, 86_400))
        (tmp_path / "a.json").rename(landing_dir / "a.json")
        stream.processAllAvailable()
    finally:
        stream.stop()
    bronze = warehouse.table(layout.RAW_WEBHOOKS).read()
    assert rows_of(bronze) == [("é€", "a.json", 5, "1970-01-02T00:00:00.000000", None)]


def test_ingests_subdirectories_and_infers_account_id_from_path(
    spark, warehouse, tmp_path
):
    for subdir, name in (("account_id=12/2025-03-01", "a.json"), ("loose", "b.json")):
        (tmp_path / subdir).mkdir(parents=True)
        write_landing_files(tmp_path / subdir, {name: '{\n"event": "x"}'})
    ingest_webhooks(
        warehouse,
        landing.stream_files(spark, str(tmp_path), account_id=7),
        AVAILABLE_NOW,
    )
    bronze = warehouse.table(layout.RAW_WEBHOOKS).read()
    assert rows_of(bronze.select("source_file", "account_id")) == [
        ("a.json", 12),
        ("b.json", 7),
    ]
    assert rows_of(landing.read_documents(spark, str(tmp_path))) == [("x",), ("x",)]


def test_small_batch_writes_one_file_regardless_of_state_partition_count(
    spark, small_tables
):
    live_table = start_live_table(
        Inputs(spark, small_tables), "booking_rate", AVAILABLE_NOW
    )
    assert sum("/batch-" in path for path in live_table.read().inputFiles()) == 1
