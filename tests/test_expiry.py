"""Tests for erasing the PII of inactive invitees. All personal data is synthetic."""

import json
from datetime import date
from functools import partial

import pytest

from bookyield.plans import bronze, expiry, queries, refresh
from bookyield.sinks import layout
from bookyield.sinks.tables import Table
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.inputs import Inputs
from bookyield.streaming import live_tables
from bookyield.streaming.runner import AVAILABLE_NOW
from tests.builders import document, make_input_df, make_webhook_rows, write_inputs
from tests.comparison import assert_same_rows, rows_of

RETENTION_CUTOFF = date(2025, 4, 1)
make_expired_document = partial(
    document, at="2025-02-28T23:59:59Z", start="2025-03-01T00:59:59+01:00"
)
parse_json_preserving_numbers = partial(
    json.loads, parse_int=lambda digits: [digits], parse_float=lambda digits: [digits]
)


def test_erases_pii_only_for_invitees_without_recent_documents(spark, tmp_path):
    numeric_json_template = '{"a": [1.50, -0, 1e999, %s, null, "7 \\" 8"], "email": "top", "payload": {"name": 1, "x": {"name": 2}}}'
    cases = [
        (make_expired_document("a", email=" Ann@mail.example"), 1, None, "kept"),
        (
            make_expired_document(
                "b", "any", email="ann@mail.example", start="2025-03-01T00:00:00"
            ),
            1,
            None,
            "kept",
        ),
        (
            make_expired_document(
                "c", email="ann@mail.example", name="Ann", questions_and_answers=[1]
            ),
            2,
            "2025-04-01T00:00:00",
            "erased",
        ),
        (make_expired_document("f", email="bo@mail.example"), None, None, "kept"),
        (document("g", email="bo@mail.example"), None, None, "kept"),
        (make_expired_document("d", email=""), 1, None, "erased"),
        (document("e", email=""), 1, None, "kept"),
        (numeric_json_template % ("9" * 50), 1, None, "erased"),
        ('{"payload": [{"email": "x"}], "k": 1, "k": 2}', 1, None, "erased"),
        ('{"cut', 1, "2025-03-01T00:00:00Z", "kept"),
        ('{"cut', 1, "soon", "blanked"),
    ]
    rows = make_webhook_rows(*(raw_json for raw_json, *_ in cases))
    rows = [
        {**row, "account_id": case[1], "s3_last_modified": case[2]}
        for row, case in zip(rows, cases)
    ]
    result = sorted(
        queries.personal_data_expiry(
            spark, write_inputs(tmp_path, raw_webhooks=rows * 2)
        ).collect()
    )
    assert [(row.action, row.stored_rows) for row in result] == [
        (case[3], 2) for case in cases
    ]
    assert [row[4:] for row in result[1:3]] == [("b", "ann@mail.example"), ("c", None)]
    for row, (raw_json, *_) in zip(result, cases):
        if row.action != "erased":
            assert row.raw_json == (raw_json if row.action == "kept" else "")
            continue
        expected = parse_json_preserving_numbers(raw_json)
        if isinstance(payload := expected["payload"], dict):
            expected["payload"] = {
                key: payload[key] for key in payload.keys() - expiry.PII_KEYS
            }
        assert parse_json_preserving_numbers(row.raw_json) == expected


def test_expiry_preserves_gold_removes_old_versions_and_is_idempotent(
    spark, warehouse, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    table = warehouse.table(layout.RAW_WEBHOOKS)
    bronze.import_history(
        warehouse, inputs["raw_webhooks"], inputs["raw_campaign_data"]
    )
    gold_before = list(map(rows_of, refresh.rebuild(warehouse, inputs["channel_map"])))
    actions = rows_of(expiry.expire_personal_data(warehouse, RETENTION_CUTOFF))
    first_run_rows = rows_of(table.read())
    assert {action for _, action in actions} == {"kept", "erased", "blanked"}
    assert_same_rows(expiry.expire_personal_data(warehouse, RETENTION_CUTOFF), actions)
    assert rows_of(table.read()) == first_run_rows and not table.superseded_folders()
    assert (
        list(map(rows_of, refresh.rebuild(warehouse, inputs["channel_map"])))
        == gold_before
    )


def test_expiry_fails_on_row_loss_or_live_tables_and_logs_versions_from_other_runs(
    spark, warehouse, monkeypatch, caplog
):
    table = warehouse.table(layout.RAW_WEBHOOKS)
    original_write = Table._write
    table.append(
        make_input_df(
            spark,
            "raw_webhooks",
            make_webhook_rows(make_expired_document("a"), make_expired_document("b")),
        ),
        batch=4,
    )
    with monkeypatch.context() as patch, pytest.raises(
        expiry.ExpiryError, match="number of rows"
    ):
        patch.setattr(
            Table,
            "_write",
            lambda self, df, target: original_write(self, df.offset(1), target),
        )
        expiry.expire_personal_data(warehouse, RETENTION_CUTOFF)

    expiry.expire_personal_data(
        Warehouse(spark, warehouse.root, warehouse.prefix), RETENTION_CUTOFF
    )
    assert (
        table.read().count() == 2
        and table.holds(4)
        and table.superseded_folders()[0] in caplog.text
    )

    live_tables.parsed_webhooks(warehouse, table.stream(), AVAILABLE_NOW)
    with pytest.raises(expiry.ExpiryError, match="parsed_webhooks"):
        expiry.expire_personal_data(warehouse, RETENTION_CUTOFF)


def test_previous_version_is_scanned_once_to_classify_and_once_to_rewrite(
    spark, warehouse, scanned
):
    table = warehouse.table(layout.RAW_WEBHOOKS)
    table.append(
        make_input_df(
            spark,
            "raw_webhooks",
            make_webhook_rows(
                make_expired_document("a", email="ann@mail.example"),
                make_expired_document("b"),
            )
            * 2,
        )
    )
    expiry.expire_personal_data(warehouse, RETENTION_CUTOFF)
    assert sum("/version-" in path for path in scanned) == 2
    assert sum("/staging-" in path for path in scanned) == 1


def test_expiry_blanks_null_and_empty_json_and_handles_empty_table(
    spark, tmp_path, empty_tables
):
    recent_row = {
        "source_file": "late.json",
        "raw_json": None,
        "s3_last_modified": "2025-03-01T00:00:00Z",
    }
    data_dir = write_inputs(
        tmp_path, raw_webhooks=[*make_webhook_rows(None, "") * 3, recent_row]
    )
    assert rows_of(queries.personal_data_expiry(spark, data_dir)) == [
        ("file-00000.json", "blanked", 3, "", None, None),
        ("file-00001.json", "blanked", 3, "", None, None),
        ("late.json", "kept", 1, None, None, None),
    ]
    assert queries.personal_data_expiry(spark, empty_tables).isEmpty()


@pytest.mark.parametrize("names", [(None, "b.json"), ("a.json", "a.json")])
def test_null_or_conflicting_source_file_fails_without_modifying_bronze(
    spark, warehouse, names
):
    documents = make_expired_document(
        "a", email="ann@mail.example"
    ), make_expired_document("b", email="bo@mail.example")
    webhooks_df = make_input_df(
        spark,
        "raw_webhooks",
        [
            {"source_file": name, "raw_json": raw_json}
            for name, raw_json in zip(names, documents)
        ],
    )
    table = warehouse.table(layout.RAW_WEBHOOKS)
    table.append(webhooks_df)
    with pytest.raises(expiry.ExpiryError, match="^1 source files"):
        expiry.expire_personal_data(warehouse, RETENTION_CUTOFF)
    assert_same_rows(table.read(), webhooks_df)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda actions_df: actions_df.offset(1),
        lambda actions_df: actions_df.union(actions_df),
    ],
)
def test_expiry_fails_on_missing_or_duplicate_actions(
    spark, warehouse, monkeypatch, spoil
):
    original_decide = expiry.decide
    monkeypatch.setattr(expiry, "decide", lambda *args: spoil(original_decide(*args)))
    warehouse.table(layout.RAW_WEBHOOKS).append(
        make_input_df(
            spark,
            "raw_webhooks",
            make_webhook_rows(make_expired_document("a"), make_expired_document("b")),
        )
    )
    with pytest.raises(expiry.ExpiryError, match="number of rows"):
        expiry.expire_personal_data(warehouse, RETENTION_CUTOFF)
