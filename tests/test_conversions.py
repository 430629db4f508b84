"""Tests for the conversion feed exported to ad channels. All personal data is synthetic."""

import csv
import hashlib
from functools import partial

import pytest

from bookyield.plans import conversions, queries
from bookyield.sources.webhooks import CANCELED
from tests.builders import CHANNEL_MAP, document, make_input_df, make_webhook_rows
from tests.comparison import assert_same_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_changes_are_exported_exactly_once_per_channel_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_export(*batches: list[str]) -> int:
        batch_dfs = [
            make_input_df(spark, "raw_webhooks", make_webhook_rows(*webhooks))
            for webhooks in batches
        ]
        active_df = conversions.get_active_conversions(
            batch_dfs, make_input_df(spark, "channel_map", CHANNEL_MAP)
        )
        return conversions.export_changes(warehouse, active_df, str(tmp_path)).count()

    first_batch = [
        document("anonymous", name="Ann", questions_and_answers=[{"answer": "123456"}]),
        document("by mail", email=" Ann@Mail.example", name="Ann"),
        document(
            "by phone",
            channel="video",
            questions_and_answers=[{"answer": "+999 555-0100"}],
        ),
        document("undated", at="soon", email="bo@mail.example"),
        document("too late", CANCELED),
    ]
    second_batch = [
        document("by mail", channel="video", email="other@mail.example"),
        document("by phone", CANCELED, channel="unmapped"),
        document("too late", email="cy@mail.example"),
        document("new", email="di@mail.example"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(conversions, "export_csv", lambda *_, **__: 1 / 0)
        run_export(first_batch)
    assert [
        run_export(first_batch, second_batch),
        run_export(first_batch, second_batch),
    ] == [2, 0]

    exported_rows = sorted(
        (
            *path.parts[-3:-1],
            row["invitee_uri"],
            row["action"],
            row["email_sha256"],
            row["phone_sha256"],
        )
        for path in tmp_path.rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    )
    assert exported_rows == [
        (
            "batch-000001",
            "marketing_channel=search",
            "by mail",
            "add",
            sha256("ann@mail.example"),
            "",
        ),
        (
            "batch-000001",
            "marketing_channel=video",
            "by phone",
            "add",
            "",
            sha256("9995550100"),
        ),
        (
            "batch-000002",
            "marketing_channel=search",
            "new",
            "add",
            sha256("di@mail.example"),
            "",
        ),
        (
            "batch-000002",
            "marketing_channel=video",
            "by phone",
            "retract",
            "",
            sha256("9995550100"),
        ),
    ]
    assert not any(
        "@" in path.read_text() or "Ann" in path.read_text()
        for path in tmp_path.rglob("*.csv")
    )


def test_conversion_feed_scans_each_input_once_for_both_batches(
    spark, small_tables, scanned
):
    exported_df = queries.ad_conversion_feed(spark, small_tables)
    assert {row.batch for row in exported_df.collect()} == {1, 2}
    scanned_inputs = sorted(
        path.rpartition("/")[2] for path in scanned if path.endswith(".parquet")
    )
    assert scanned_inputs == [
        "channel_map.parquet",
        "raw_webhooks.parquet",
        "webhook_files.parquet",
    ]


def test_point_in_time_conversions_exclude_later_batches(spark):
    # The malformed payloads are synthetic.
    make_booking = partial(document, email="ann@mail.example")
    first_batch = [
        make_booking("stays"),
        make_booking("goes"),
        make_booking("undated", at=None),
        document("anonymous"),
        make_booking(None),
        None,
    ]
    first_batch += [
        make_booking("mapped later", channel="unmapped"),
        document("canceled first", CANCELED),
        "",
        '{"cut',
    ]
    second_batch = [
        make_booking(uri, channel="video")
        for uri in ("stays", "undated", "anonymous", "mapped later", "at once")
    ]
    second_batch += [
        make_booking("canceled first"),
        *(document(uri, CANCELED) for uri in ("goes", "at once", None)),
    ]
    last_batch = [
        make_booking("goes"),
        document("goes", CANCELED),
        document("mapped later", CANCELED),
    ]
    null_source_row = {
        "source_file": None,
        "raw_json": make_booking("nameless"),
        "account_id": None,
    }
    batches = [
        make_webhook_rows(*first_batch) * 2,
        make_webhook_rows(*second_batch, prefix="a"),
        [],
        [*make_webhook_rows(*last_batch), null_source_row],
    ]
    batch_dfs = [make_input_df(spark, "raw_webhooks", rows) for rows in batches]
    channel_map_df = make_input_df(spark, "channel_map", CHANNEL_MAP)

    history_df = conversions.get_active_conversions(
        batch_dfs, channel_map_df, as_history=True
    )
    for batch_count, expected_uri in enumerate(
        ["goes", "mapped later", "mapped later", "nameless"], 1
    ):
        active_df = conversions.get_active_conversions_as_of(history_df, batch_count)
        assert sorted(row.invitee_uri for row in active_df.collect()) == [
            expected_uri,
            "stays",
        ]
        assert_same_rows(
            active_df,
            conversions.get_active_conversions(batch_dfs[:batch_count], channel_map_df),
        )
