"""Tests for warehouse tables: atomic writes, idempotent replays, upserts and catalog recovery."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from bookyield.sinks import layout
from bookyield.sinks.layout import TableSpec
from bookyield.sinks.tables import MissingTableError
from bookyield.sinks.warehouse import Warehouse
from tests.comparison import rows_of

UNKEYED_SPEC = TableSpec("silver", "numbers")
KEYED_SPEC = TableSpec("gold", "scores", key=("player",))


def numbers(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def scores(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS scores(player, score)"
    )


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    id_expr = when(col("id") < 7, col("id")).otherwise(raise_error("stop"))
    return spark.range(0, 8, 1, 4).select(id_expr.alias("id"))


@pytest.fixture
def on_disk(spark, warehouse, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a folder's name"), warehouse.prefix)


def clear_catalog(warehouse: Warehouse) -> None:
    for layer in ("bronze", "silver", "gold"):
        database = f"{warehouse.prefix}_{layer}"
        if warehouse.spark.catalog.databaseExists(database):
            for table in warehouse.spark.catalog.listTables(database):
                if not table.isTemporary:
                    object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                    warehouse.spark.sql(f"DROP {object_type} {database}.{table.name}")


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.table(UNKEYED_SPEC).read()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_and_replace_are_visible_in_sql(spark, warehouse, file_format):
    table = Warehouse(spark, warehouse.root, warehouse.prefix, file_format).table(
        UNKEYED_SPEC
    )
    sum_query = f"SELECT sum(id) FROM {warehouse.prefix}_silver.numbers"
    table.append(spark.range(3))
    assert spark.sql(sum_query).first()[0] == 3
    table.append(spark.range(10, 11))
    assert spark.sql(sum_query).first()[0] == 13
    table.replace(table.read().filter("id > 1"))
    assert spark.sql(sum_query).first()[0] == 12
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize("change", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, on_disk, failing_rows, change):
    table = on_disk.table(UNKEYED_SPEC)
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        getattr(table, change)(failing_rows)
    assert numbers(table) == [0, 1]
    assert [
        path.name for path in Path(on_disk.root, "silver", "numbers").iterdir()
    ] == ["version-000001"]


def test_replace_allows_schema_change_but_append_rejects_it(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    table.replace(spark.range(1))
    table.replace(scores(spark, ("ann", 1)))
    table.append(scores(spark, ("bob", 2)).select("score", "player"))
    assert rows_of(table.read()) == [("ann", 1), ("bob", 2)]
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1))


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert numbers(table) == [0, 1]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_avoids_scanning_multi_file_batches_and_drops_empty_batches(
    spark, warehouse, scanned, file_format
):
    table = Warehouse(spark, warehouse.root, warehouse.prefix, file_format).table(
        UNKEYED_SPEC
    )
    four_partition_df = spark.range(0, 8, 1, 4)
    for batch_id in (0, 1):
        table.append(four_partition_df, batch_id)
    assert not scanned
    for batch_id, condition in enumerate(
        ["id % 9 = 8", "false", "id = 0", "id = 7"], 2
    ):
        table.append(four_partition_df.filter(condition), batch_id)
    assert table.batches() == [0, 1, 4, 5]


def test_append_missing_is_idempotent(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    for end in (2, 4, 4):
        table.append_missing(spark.range(end), ["id"])
    assert numbers(table) == [0, 1, 2, 3]


def test_upsert_replaces_all_rows_for_key_and_ignores_replayed_batches(
    spark, warehouse
):
    table = warehouse.keyed_table(KEYED_SPEC)
    table.upsert(scores(spark, ("ann", 1), ("ann", 2), ("bob", 3)), batch=0)
    table.upsert(scores(spark, ("ann", 4), ("cy", 5)), batch=1)
    table.upsert(scores(spark, ("ann", 1), ("ann", 2), ("bob", 3)), batch=0)
    assert rows_of(table.read()) == [("ann", 4), ("bob", 3), ("cy", 5)]


def test_compaction_drops_superseded_changes_and_preserves_last_batch_id(
    spark, warehouse
):
    table = warehouse.keyed_table(KEYED_SPEC)
    table.compact_after = 2
    for batch_id in (0, 1, 2):
        table.upsert(
            scores(spark, ("ann", batch_id), (f"guest{batch_id}", 0)), batch_id
        )
    table.upsert(scores(spark, ("ann", 99)), batch=2)
    assert rows_of(table.read()) == [
        ("ann", 2),
        ("guest0", 0),
        ("guest1", 0),
        ("guest2", 0),
    ]
    assert table.changes.read().count() == 4


def test_all_table_types_are_recovered_after_catalog_reset(spark, on_disk):
    on_disk.table(layout.RAW_SPEND).append(spark.range(2))
    on_disk.table(layout.COMPACTED_WEBHOOKS).replace(
        spark.range(1).withColumn("arrival_month", lit("2025-03"))
    )
    for seats in (1, 2):
        on_disk.keyed_table(layout.MEETING_SEATS).upsert(
            scores(spark, ("meeting", seats)).toDF("event_uri", "seats")
        )
    clear_catalog(on_disk)
    assert {name: rows_of(df) for name, df in on_disk.stored_tables().items()} == {
        "raw_campaign_data": [(0,), (1,)],
        "raw_webhooks_compacted": [(0, "2025-03")],
        "meeting_seats": [("meeting", 2)],
    }


def test_replace_rejects_catalog_table_owned_by_another_warehouse(
    spark, warehouse, on_disk
):
    warehouse.table(UNKEYED_SPEC).append(spark.range(2))
    with pytest.raises(ValueError, match="already has a table"):
        on_disk.table(UNKEYED_SPEC).replace(spark.range(5))
    assert numbers(warehouse.table(UNKEYED_SPEC)) == [0, 1]


def test_rejects_sql_injection_in_prefix(spark):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, "root", "x; DROP TABLE y")
