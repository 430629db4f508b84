"""Tests for loading into existing, user-managed catalog tables."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from bookyield.cli import main
from bookyield.sinks.existing import ExistingTable
from bookyield.sinks.tables import MissingTableError
from tests.builders import add_rows, make_spend_line, write_inputs
from tests.comparison import rows_of

TABLES = {
    "webhook": "(Account_ID bigint, note string, source_file string, raw_json string) USING orc",
    "download": """(download_timestamp string, raw_json string, source_file string, file_url string,
        file_size_bytes bigint, is_fallback_generated boolean, account_id bigint)
        USING parquet PARTITIONED BY (account_id)""",
    "spend": "(daily_spend double, download_timestamp string) USING json",
}


@pytest.fixture
def tables(spark, warehouse, tmp_path) -> dict[str, ExistingTable]:
    spark.sql(
        f"CREATE DATABASE {warehouse.prefix} LOCATION :path",
        {"path": str(tmp_path / "theirs")},
    )
    for name, ddl in TABLES.items():
        spark.sql(f"CREATE TABLE {warehouse.prefix}.{name} {ddl}")
    return {name: ExistingTable(spark, f"{warehouse.prefix}.{name}") for name in TABLES}


@pytest.mark.parametrize("stops_after_writing", [True, False])
def test_load_is_exactly_once_across_formats_and_tables_remain_writable(
    spark, tables, tmp_path, monkeypatch, capsys, stops_after_writing
):
    def make_manifest_run(run_id: int, *file_names: str) -> dict:
        response = {
            "http_status": 200,
            "manifest_json": json.dumps(
                {"files": [{"name": name} for name in file_names]}
            ),
        }
        return {
            "run_id": run_id,
            "account_id": 5,
            "base_url": "feed/",
            "run_at": datetime(2025, 3, run_id),
            **response,
        }

    def failing_append(table, df, original_append=ExistingTable.append):
        if stops_after_writing:
            original_append(table, df)
        raise ConnectionError("stopped")

    input_dir = write_inputs(
        tmp_path / "inputs",
        webhook_files=[{"file_name": "a", "content": "new", "account_id": 5}],
        spend_manifests=[
            make_manifest_run(1, "s"),
            make_manifest_run(2, "s", "gone"),
            make_manifest_run(3, "gone"),
            make_manifest_run(4),
        ],
        spend_files=[
            {
                "file_url": "feed/s",
                "http_status": 200,
                "content": json.dumps([make_spend_line(7)]),
            }
        ],
    )
    command = [
        "load-catalog",
        "--inputs",
        input_dir,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    command += [
        arg for name, table in tables.items() for arg in (f"--{name}-table", table.name)
    ]
    spark.sql(f"INSERT INTO {tables['webhook'].name} VALUES (5, 'theirs', 'a', 'old')")
    spark.sql(
        f"INSERT INTO {tables['spend'].name} VALUES (1, '2025-03-01T00:00:00.000000')"
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(ExistingTable, "append", failing_append)
        main(command)
    add_rows(
        input_dir,
        "webhook_files",
        [{"file_name": "b", "content": "later", "account_id": 6}],
    )
    main(command)
    spark.sql(
        f"INSERT INTO {tables['webhook'].name} VALUES (7, 'theirs', 'c', 'after')"
    )

    assert rows_of(tables["webhook"].read()) == [
        (5, "theirs", "a", "old"),
        (5, None, "a", "new"),
        (6, None, "b", "later"),
        (7, "theirs", "c", "after"),
    ]
    assert (
        rows_of(tables["download"].read().select("source_file", "account_id"))
        == [("s", 5)] * 2
    )
    assert rows_of(tables["spend"].read()) == [
        (1.0, "2025-03-01T00:00:00.000000"),
        (7.0, "2025-03-02T00:00:00.000000"),
    ]
    assert capsys.readouterr().out.splitlines()[:4] == [
        "Run 1: loaded 1 of 1 files",
        "Run 2: loaded 1 of 2 files",
        "Run 3: loaded 0 of 1 files; every download failed",
        "Run 4: loaded 0 of 0 files; its manifest lists no file",
    ]


def test_missing_table_raises_instead_of_being_created(spark):
    with pytest.raises(MissingTableError, match="nowhere"):
        ExistingTable(spark, "nowhere")
