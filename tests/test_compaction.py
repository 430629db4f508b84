"""Tests for writing the compacted bronze table and reading it back with identical results."""

import re

import pytest

from bookyield.plans import bronze, compaction, refresh
from bookyield.sinks import layout
from bookyield.sinks.tables import Table
from bookyield.sources.compacted import read_stored_webhooks
from bookyield.sources.inputs import Inputs
from tests.builders import document, make_input_df, make_webhook_rows
from tests.comparison import assert_same_rows, rows_of
from tests.test_plans import final_plan


def test_compaction_with_data_loss_is_not_published(
    spark, warehouse, small_tables, monkeypatch
):
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, target: original_write(table, df.offset(1), target),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_webhooks(
            warehouse, Inputs(spark, small_tables)["raw_webhooks"]
        )
    assert not warehouse.table(layout.COMPACTED_WEBHOOKS).exists()


def test_compaction_shuffles_once_and_writes_one_file_per_month(
    spark, warehouse, small_tables, monkeypatch
):
    original_write, written_dfs = Table._write, []
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, target: written_dfs.append(df)
        or original_write(table, df, target),
    )
    compacted_df = compaction.compact_webhooks(
        warehouse, Inputs(spark, small_tables)["raw_webhooks"]
    )
    assert len(re.findall(r"- Exchange ", final_plan(written_dfs[0]))) == 1
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("arrival_month").distinct().count()
    )


def test_duplicates_of_skewed_key_are_counted_and_restored(spark, warehouse):
    skewed_row, *other_rows = make_webhook_rows(*(document(f"u{i}") for i in range(30)))
    table = warehouse.table(layout.RAW_WEBHOOKS)
    table.append(
        make_input_df(spark, "raw_webhooks", [skewed_row] * 100_001 + other_rows * 2)
    )
    compacted_df = compaction.compact_webhooks(
        warehouse, table.read(), rows_per_file=10
    )
    assert rows_of(compacted_df.groupBy("copies").count()) == [(100_001, 1), (2, 29)]
    assert_same_rows(
        *(
            df.groupBy(*df.columns).count()
            for df in (read_stored_webhooks(warehouse), table.read())
        )
    )


def test_rebuild_from_compacted_rows_and_later_batches_leaves_gold_unchanged(
    spark, warehouse, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    table = warehouse.table(layout.RAW_WEBHOOKS)
    duplicates_df = inputs["raw_webhooks"].filter("source_file < '0100'")
    bronze.import_history(
        warehouse, inputs["raw_webhooks"], inputs["raw_campaign_data"]
    )
    table.append(duplicates_df, batch=0)
    snapshot_df = table.read()
    table.append(duplicates_df, batch=1)
    expected = list(map(rows_of, refresh.rebuild(warehouse, inputs["channel_map"])))

    compaction.compact_webhooks(warehouse, snapshot_df)
    scanned_paths = {
        path
        for (path,) in read_stored_webhooks(warehouse)
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    }
    assert all(re.search("_compacted/|/batch-0+1/", path) for path in scanned_paths)
    assert_same_rows(read_stored_webhooks(warehouse), table.read())
    assert (
        list(map(rows_of, refresh.rebuild(warehouse, inputs["channel_map"])))
        == expected
    )

    table.append(duplicates_df)
    assert_same_rows(read_stored_webhooks(warehouse), table.read())
