"""End-to-end CLI tests, from file ingestion to result export."""

import csv
import json
import re

import pytest
from pyspark.errors import AnalysisException

from bookyield.cli import main
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from tests.builders import document, make_spend_line
from tests.comparison import assert_same_rows


def test_ingests_files_and_exports_cost_table(
    spark, warehouse, empty_tables, tmp_path, capsys
):
    files = {
        "landing/a.json": document("a"),
        "landing/b.json": document("b", email="bo@mail.example"),
        "feed/file_index.json": json.dumps({"files": [{"name": "march.json"}]}),
        "feed/march.json": json.dumps([make_spend_line(30)]),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        warehouse.prefix,
    ]

    main(
        [
            "ingest-webhooks",
            *warehouse_args,
            "--landing",
            str(tmp_path / "landing"),
            "--trigger",
            "available-now",
        ]
    )
    main(
        [
            "ingest-spend",
            *warehouse_args,
            "--feed",
            str(tmp_path / "feed"),
            "--base-url",
            "feed/",
            "--account-id",
            "1",
        ]
    )
    assert re.search(
        "loaded 1 of 1 files\nTotals: .*\nSample: .*march.json", capsys.readouterr().out
    )
    main(
        [
            "export-conversions",
            *warehouse_args,
            "--inputs",
            empty_tables,
            "--to",
            str(tmp_path / "feed out"),
        ]
    )
    main(["expire", *warehouse_args, "--keep-from", "2026-01-01"])
    assert re.search(
        r"(?s)\|search\|add\|1\|.*\|erased\|2\|",
        capsys.readouterr().out.replace(" ", ""),
    )
    main(["rebuild", *warehouse_args, "--inputs", empty_tables])
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT * FROM cost_per_booking_by_channel",
            "--csv",
            str(tmp_path / "out"),
        ]
    )

    [csv_path] = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["marketing_channel", "total_booked_calls", "total_spend", "cost_per_booking"],
        ["search", "2", "30.0", "15.0"],
    ]
    with pytest.raises(AnalysisException):
        main(["sql", *warehouse_args, "SELECT * FROM nowhere"])


@pytest.fixture(scope="module")
def refreshed(spark, small_tables) -> Warehouse:
    """Return a warehouse after one refresh, with its parsed tables up to date."""
    warehouse = Warehouse.scratch(spark)
    main(["refresh", *build_cli_args(warehouse, small_tables), "--import-history"])
    parsed_tables = ["parsed_webhooks", "parsed_downloads"]
    main(
        [
            "follow",
            *parsed_tables,
            *build_cli_args(warehouse, small_tables),
            "--trigger",
            "available-now",
        ]
    )
    return warehouse


def build_cli_args(warehouse: Warehouse, input_dir: str | None = None) -> list[str]:
    return [
        "--warehouse",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
        *(["--inputs", input_dir] if input_dir else []),
    ]


def test_refresh_prints_cost_table(refreshed, small_tables, capsys):
    main(["refresh", *build_cli_args(refreshed, small_tables), "--import-history"])
    assert "cost_per_booking" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["rebuild", "refresh"])
def test_rebuild_from_parsed_webhooks_produces_same_silver_table(
    refreshed, small_tables, command
):
    expected_df = refreshed.table(layout.WEBHOOK_FLAT).read()
    main([command, *build_cli_args(refreshed, small_tables), "--parsed"])
    assert_same_rows(refreshed.table(layout.WEBHOOK_FLAT).read(), expected_df)


def test_fallback_downloads_remain_unresolved_for_unreachable_feed(
    warehouse, tmp_path, capsys
):
    (tmp_path / "feeds.csv").write_text("account_id,base_url\n1,nowhere/\n")
    main(
        [
            "download-spend",
            *build_cli_args(warehouse),
            "--feeds",
            str(tmp_path / "feeds.csv"),
            "--run-at",
            "2025-03-10",
        ]
    )
    assert "loaded 0 of 7 files; every download failed" in capsys.readouterr().out
    main(["retry-spend", *build_cli_args(warehouse)])
    assert capsys.readouterr().out.count("no_response") == 7


def test_sql_count_supports_qualified_table_names(refreshed, capsys):
    statement = f"SELECT * FROM {refreshed.prefix}_silver.webhook_flat LIMIT 10"
    main(["sql", *build_cli_args(refreshed), statement, "--count"])
    assert "|result|10|29|" in capsys.readouterr().out.replace(" ", "")


def test_tables_command_lists_row_and_column_counts(refreshed, warehouse, capsys):
    main(["tables", *build_cli_args(refreshed)])
    booking_count = refreshed.table(layout.WEBHOOK_FLAT).read().count()
    assert f"|webhook_flat|{booking_count}|29|" in capsys.readouterr().out.replace(
        " ", ""
    )
    with pytest.raises(SystemExit, match="no tables"):
        main(["tables", *build_cli_args(warehouse)])


@pytest.mark.parametrize(
    ("view", "row"), [([], "|a.json|17|"), (["--schema"], "|a.b|double|")]
)
def test_inspect_landing_prints_files_or_schema(spark, tmp_path, capsys, view, row):
    (tmp_path / "a.json").write_text('{"a": {"b": 0.5}}')
    main(["inspect-landing", "--landing", str(tmp_path), *view])
    assert row in capsys.readouterr().out.replace(" ", "")


def test_compact_prints_compacted_months(refreshed, capsys):
    main(["compact", *build_cli_args(refreshed)])
    assert "2025-03" in capsys.readouterr().out


@pytest.mark.parametrize("reading", [[], ["--parsed"]])
def test_warehouse_reconciliation_counts_all_ingested_rows(
    refreshed, small_tables, tmp_path, reading
):
    export_args = ["--csv", str(tmp_path / "out")]
    main(
        [
            "query",
            "booking_reconciliation",
            *build_cli_args(refreshed, small_tables),
            *reading,
            *export_args,
        ]
    )
    rows = [
        row
        for part_file in tmp_path.glob("out/*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert (
        sum(int(row["bronze_rows"]) for row in rows)
        == refreshed.table(layout.RAW_WEBHOOKS).read().count()
    )


def test_named_query_prints_results(spark, small_tables, capsys):
    main(["query", "bronze_spend_audit", "--inputs", small_tables])
    assert "fallback_files" in capsys.readouterr().out


def test_dry_run_reads_warehouse_without_modifying_it(refreshed, small_tables, capsys):
    table = refreshed.table(layout.WEBHOOK_FLAT)
    files_before = table.read().inputFiles()
    main(
        [
            "query",
            "silver_webhook_flat",
            *build_cli_args(refreshed, small_tables),
            "--count",
        ]
    )
    assert f"|{table.read().count()}|29|" in capsys.readouterr().out.replace(" ", "")
    assert table.read().inputFiles() == files_before


def test_parsed_flag_requires_warehouse(spark, small_tables):
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["query", "spend_spikes", "--parsed", "--inputs", small_tables])
