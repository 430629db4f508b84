"""Tests for the bronze, silver and gold jobs: idempotency, batch replay, failure recovery and edge cases."""

import json
from datetime import date, datetime, timezone
from itertools import count

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from bookyield import definitions
from bookyield.plans import bronze, current_state, gold, queries, refresh, silver
from bookyield.quality import schemas, spend, webhooks
from bookyield.sinks import layout
from bookyield.sinks.folders import Folder
from bookyield.sinks.tables import MissingTableError
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources import landing
from bookyield.sources.manifests import MANIFEST_NAME
from bookyield.sources.webhooks import CANCELED
from tests.builders import (
    CHANNEL_MAP,
    document,
    download,
    make_input_df,
    make_spend_line,
    make_webhook_rows,
)
from tests.comparison import assert_same_rows, rows_of, run_sql

RUN_AT = datetime(2025, 3, 10, 1, 0, tzinfo=timezone.utc)


@pytest.fixture
def channel_map(spark):
    return make_input_df(spark, "channel_map", CHANNEL_MAP)


def bronze_spend(spark, *downloads):
    return make_input_df(spark, "raw_campaign_data", list(downloads))


def bronze_webhooks(spark, *documents, prefix="file"):
    return make_input_df(
        spark, "raw_webhooks", make_webhook_rows(*documents, prefix=prefix)
    )


def read_table_rows(warehouse, spec, *columns):
    return rows_of(warehouse.table(spec).read().select(*columns))


def test_spend_ingestion_follows_manifest_and_is_idempotent(spark, warehouse, tmp_path):
    files = [
        {"name": "a.json"},
        {"name": "b.json", "url": "feed/a.json"},
        {"name": "gone.json", "url": None},
        {},
    ]
    (tmp_path / MANIFEST_NAME).write_text(json.dumps({"files": files}, indent=2))
    (tmp_path / "a.json").write_bytes("é€".encode())
    (tmp_path / "unlisted.json").write_text("[]")
    for _ in range(2):
        audit = bronze.ingest_spend(
            warehouse,
            *landing.read_feed_mirror(spark, str(tmp_path), "feed/", 1, RUN_AT),
        )
        assert tuple(audit) == (2, 4, 4 / 1024 / 1024, 0)
    assert read_table_rows(
        warehouse, layout.RAW_SPEND, "source_file", "file_url", "download_timestamp"
    ) == [
        ("a.json", "feed/a.json", "2025-03-10T01:00:00.000000"),
        ("b.json", "feed/a.json", "2025-03-10T01:00:00.000000"),
    ]
    assert read_table_rows(
        warehouse, layout.FAILED_DOWNLOADS, "position", "reason"
    ) == [(3, "not_found"), (4, "no_name")]


@pytest.mark.parametrize(
    ("manifest", "days"),
    [(None, range(3, 10)), ('{"files": [', range(3, 10)), ('{"files": []}', [])],
)
def test_only_missing_or_malformed_manifest_falls_back_to_seven_days(
    spark, warehouse, tmp_path, manifest, days
):
    if manifest:
        (tmp_path / MANIFEST_NAME).write_text(manifest)
    for day in range(1, 12):
        (tmp_path / f"spend_data_2025-03-{day:02d}.json").write_text("[]")
    bronze.ingest_spend(
        warehouse, *landing.read_feed_mirror(spark, str(tmp_path), "feed/", 1, RUN_AT)
    )
    expected = [(f"spend_data_2025-03-{day:02d}.json", True) for day in days]
    assert (
        read_table_rows(
            warehouse, layout.RAW_SPEND, "source_file", "is_fallback_generated"
        )
        == expected
    )


def test_audit_raises_if_table_is_missing(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError):
        bronze.audit_spend(warehouse)
    with pytest.raises(MissingTableError):
        queries.bronze_spend_audit(spark, str(tmp_path))


def test_lists_landing_files_and_infers_schema(spark, tmp_path):
    files = {
        "a.json": """{"n": 1, "x": 1, "Case": true, "case": null,
            "mixed": {"below": 1}, "list": [{"k": [1]}], "none": []}""",
        "b.json": '{"n": 2, "n": 3, "x": 1.0, "mixed": "é", "list": null, "nulls": [null], "hollow": {}}',
        "c.json": '[{"ignored": 1}]',
        "d.json": f'{{"long": 12345678901234567890, "longer": -{"7" * 50}, "{"1" * 20}": {"1" * 20}.0}}',
        "e.json": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    sizes = [(name, len(content.encode())) for name, content in files.items()]
    assert rows_of(landing.list_files(spark, str(tmp_path))) == sizes
    assert dict(
        rows_of(schemas.infer_schema(landing.read_files(spark, str(tmp_path))))
    ) == {
        "n": "bigint",
        "x": "double",
        "Case": "boolean",
        "case": "string",
        "mixed": "string",
        "list[].k[]": "bigint",
        "nulls[]": "string",
        "long": "bigint",
        "longer": "bigint",
        "1" * 20: "double",
    }


def test_documents_with_duplicate_keys_keep_distinct_schemas(spark):
    drift_df = schemas.detect_schema_drift(
        bronze_webhooks(spark, '{"a": 1, "a": "last"}', '{"b": true, "b": null}')
    )
    assert rows_of(drift_df.drop("first_seen", "last_seen")) == [
        ("a", "string", 1),
        ("b", "null", 1),
    ]


@pytest.mark.parametrize(
    ("select", "expected"),
    [
        (silver.newer_downloads, ["first", "newer", "newer"]),
        (silver.missing_downloads, ["first", "late", "newer", "tie"]),
    ],
)
def test_high_watermark_skips_late_and_tied_downloads_but_backfill_loads_them(
    spark, warehouse, select, expected
):
    initial_downloads = [
        download("first", "2025-03-02T06:00:00", [make_spend_line(1)]),
        download("broken", "2025-03-09T00:00:00", "[{"),
    ]
    newer = download("newer", "2025-03-02T06:00:00.000001", [make_spend_line(1)])
    tie = download("tie", "2025-03-02T06:00:00", [make_spend_line(1)])
    late = download("late", "2025-03-01T06:00:00", [make_spend_line(1)])
    later_downloads = [tie, late, newer, newer]
    for downloads in (
        initial_downloads,
        initial_downloads + later_downloads,
        initial_downloads + later_downloads,
    ):
        silver.append_spend(warehouse, bronze_spend(spark, *downloads), select)
    assert [
        name for (name,) in read_table_rows(warehouse, layout.SPEND_FLAT, "source_file")
    ] == expected
    assert read_table_rows(
        warehouse, layout.SPEND_REJECTS, "source_file", "raw_json"
    ) == [("broken", "[{")]
    with pytest.raises(ValueError, match="double"):
        silver.append_spend(
            warehouse, bronze_spend(spark, *initial_downloads), silver.all_downloads
        )


def test_gold_is_sorted_and_undated_bookings_are_quarantined(
    spark, warehouse, channel_map
):
    documents = [
        document("a", start="2025-03-05T23:30:00-07:00"),
        document("a", start="2025-03-05T02:30:00Z"),
        document("b", start="2025-03-06T09:00:00Z", channel="video"),
        document("c", start="2025-03-06T09:00:00Z", channel="referral"),
        document("d", start="to be agreed", channel="video"),
    ]
    webhook_flat_df = silver.flatten_webhooks(
        bronze_webhooks(spark, *documents), channel_map
    )
    assert [
        tuple(row)
        for row in gold.rebuild_daily_calls(warehouse, webhook_flat_df).collect()
    ] == [
        (date(2025, 3, 6), "referral", 1),
        (date(2025, 3, 6), "video", 1),
        (date(2025, 3, 5), "search", 2),
    ]
    assert read_table_rows(warehouse, layout.UNDATED_BOOKINGS, "event_start_time") == [
        ("to be agreed",)
    ]

    spend_lines = [
        make_spend_line(10),
        make_spend_line(10),
        make_spend_line(12),
        make_spend_line(50, channel="video"),
    ]
    spend_lines += [
        make_spend_line(None, channel="print"),
        make_spend_line(9, channel=None),
    ]
    spend_flat_df = silver.flatten_spend(
        bronze_spend(spark, download("a", "stamp", spend_lines))
    )
    assert [
        tuple(row)
        for row in gold.rebuild_cost_per_booking(
            warehouse, webhook_flat_df, spend_flat_df
        ).collect()
    ] == [
        ("video", 2, 50.0, 25.0),
        ("search", 2, 22.0, 11.0),
        ("print", None, None, None),
        ("referral", 1, None, None),
    ]


def test_both_gold_tables_count_all_bookings_from_one_silver_scan(
    spark, warehouse, scanned
):
    channel_map_df = make_input_df(
        spark, "channel_map", [*CHANNEL_MAP, {"event_type_uri": "page/nameless"}]
    )
    documents = [
        document("a", status="active"),
        document(None, start=None),
        document("b", channel="video", start="to be agreed"),
        document("c", channel="other"),
        document("d", channel="nameless"),
        None,
        "",
    ]
    spend_lines = [
        make_spend_line(8),
        make_spend_line(3, channel="print"),
        make_spend_line(9, channel=None),
    ]
    raw_webhooks_df = make_input_df(
        spark, "raw_webhooks", make_webhook_rows(*documents) * 2
    )
    bronze.import_history(
        warehouse,
        raw_webhooks_df,
        bronze_spend(spark, download("a", "stamp", spend_lines)),
    )

    gold_tables = refresh.rebuild(warehouse, channel_map_df)
    assert sum("/webhook_flat/" in path for path in scanned) == 1
    assert rows_of(gold_tables.daily_calls) == [(date(2025, 3, 5), "search", 2)]
    assert rows_of(gold_tables.cost_per_booking) == [
        ("other", 4, None, None),
        ("print", None, 3.0, None),
        ("search", 4, 8.0, 2.0),
        ("video", 2, None, None),
    ]
    active_costs_df = refresh.rebuild(
        warehouse, channel_map_df, only_status="active"
    ).cost_per_booking
    assert rows_of(active_costs_df) == [
        ("print", None, 3.0, None),
        ("search", 2, 8.0, 4.0),
    ]


def test_daily_calls_batch_writes_only_affected_days_and_is_idempotent(
    spark, warehouse, channel_map
):
    def apply_batch(batch_id, *days):
        documents = (document("u", start=f"2025-03-0{day}T09:00:00Z") for day in days)
        webhook_flat_df = silver.flatten_webhooks(
            bronze_webhooks(spark, *documents), channel_map
        )
        daily_calls_df = gold.add_daily_calls(warehouse, webhook_flat_df, batch_id)
        return [
            (day.day, calls, added) for day, _, calls, added in rows_of(daily_calls_df)
        ]

    apply_batch(0, 1, 1, 2)
    assert (
        apply_batch(1, 2, 3)
        == apply_batch(1, 2, 3)
        == [(1, 2, 0), (2, 2, 1), (3, 1, 1)]
    )
    assert warehouse.table(layout.INCREMENTAL_DAILY_CALLS).read().count() == 4


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_current_spend_merge_is_order_independent_and_idempotent(
    spark, warehouse, order
):
    batches = [
        [
            download(
                "a", "t1", [make_spend_line(1), make_spend_line(2, channel="video")]
            ),
            download("b", "t3", [make_spend_line(7)]),
        ],
        [
            download("a", "t2", [make_spend_line(3), make_spend_line(3)]),
            download("a", "t4", [make_spend_line("9")]),
            download("b", "t2", [make_spend_line(8)]),
        ],
    ]
    for batch_index in order:
        current_state.merge_current_spend(
            warehouse, bronze_spend(spark, *batches[batch_index])
        )
    current_spend_df = warehouse.keyed_table(layout.CURRENT_SPEND).read()
    assert rows_of(
        current_spend_df.select(
            "file_url", "marketing_channel", "spend", "download_timestamp"
        )
    ) == [
        ("feed/1/a", "search", 6.0, "t2"),
        ("feed/1/b", "search", 7.0, "t3"),
    ]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_booking_state_merge_is_order_independent_and_idempotent(
    spark, warehouse, channel_map, order
):
    # Both batches use the same file names, so the raw JSON that sorts first breaks the tie for booking "tied".
    batches = [
        bronze_webhooks(
            spark,
            document("tied", channel="video"),
            document("gone", CANCELED, rescheduled=True),
        ),
        bronze_webhooks(
            spark,
            document("tied", channel="social", at="2025-03-02T10:00:00Z"),
            document("gone"),
        ),
    ]
    for batch_index in order:
        current_state.merge_booking_state(warehouse, batches[batch_index], channel_map)
    states_df = current_state.read_booking_states(
        warehouse, batches[0].union(batches[1])
    )
    event_time = datetime(2025, 3, 1, 10)
    assert rows_of(states_df) == [
        ("gone", 1, "search", "rescheduled", event_time, event_time),
        ("tied", 1, "video", "active", event_time, None),
    ]


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, warehouse):
    downloads_df = bronze_spend(
        spark,
        download("a", "t", [make_spend_line(1), make_spend_line("2")]),
        download("b", "t", "<p>"),
    )
    for _ in range(2):
        quarantined_webhooks_df = webhooks.quarantine_webhooks(
            warehouse, bronze_webhooks(spark, "<p>")
        )
        quarantined_spend_df = spend.quarantine_spend(warehouse, downloads_df)
    assert rows_of(quarantined_webhooks_df.select("reason", "raw_json")) == [
        ("malformed", "<p>")
    ]
    assert rows_of(
        quarantined_spend_df.select("line_number", "reason", "raw_text")
    ) == [
        (0, "unreadable", "<p>"),
        (2, "bad_spend", '{"date":"2025-03-01","channel":"search","spend":"2"}'),
    ]


def test_refresh_recovers_from_failure_at_every_stage(
    spark, warehouse, awkward_tables, monkeypatch
):
    baseline_warehouse = Warehouse.scratch(spark)
    queries.landing_to_gold_refresh(spark, awkward_tables, baseline_warehouse)

    original_publish = Folder.publish_as
    failed_stages = set()

    def publish_then_fail(staged, target):
        """Fail once right after each table is first written, and once after it is first appended to."""
        original_publish(staged, target)
        table_path, _, version_suffix = target.path.partition("/version-")
        if (stage := (table_path, "/" in version_suffix)) not in failed_stages:
            failed_stages.add(stage)
            raise ConnectionError("stopped")

    monkeypatch.setattr(Folder, "publish_as", publish_then_fail)
    for attempt in count():
        try:
            costs_df = queries.landing_to_gold_refresh(spark, awkward_tables, warehouse)
            break
        except (ConnectionError, StreamingQueryException):
            assert attempt < len(failed_stages)

    assert attempt >= 10
    assert_same_rows(
        costs_df,
        run_sql(awkward_tables, definitions.statement("landing_to_gold_refresh")),
    )
    recovered_tables = warehouse.stored_tables()
    for name, expected_df in baseline_warehouse.stored_tables().items():
        assert_same_rows(recovered_tables[name], expected_df)


def test_adhoc_sql_queries_all_layers_and_rejects_invalid_statements(
    spark, small_tables
):
    statement = """
        SELECT (SELECT count(*) FROM raw_webhooks) > (SELECT count(*) FROM webhook_flat),
            (SELECT count(*) FROM webhook_flat) = sum(total_booked_calls)
        FROM cost_per_booking_by_channel
    """
    assert tuple(queries.adhoc_sql_query(spark, small_tables, statement).first()) == (
        True,
        True,
    )
    for invalid_sql in (
        "SELECT * FROM nowhere",
        "SELECT nothing FROM webhook_flat",
        "SELEKT 1",
    ):
        with pytest.raises(AnalysisException):
            queries.adhoc_sql_query(spark, small_tables, invalid_sql)
