"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bookyield import definitions
from bookyield.cli import get_query_registry
from bookyield.models import cancellation
from bookyield.operators.keys import skew_safe_join, lookup_small, filter_by_keys
from bookyield.plans import bronze, silver
from bookyield.quality import schemas
from bookyield.session import temporary_settings
from bookyield.sinks import layout
from bookyield.sinks.tables import Table
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.inputs import Inputs, ParsedInputs
from bookyield.streaming import live_tables
from bookyield.streaming.runner import AVAILABLE_NOW
from tests.builders import document, make_input_df, make_webhook_rows
from tests.comparison import assert_same_rows, rows_of, run_sql


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    truncation_conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with temporary_settings(spark, truncation_conf):
        yield


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Capture DataFrames checkpointed during a test, since checkpointing truncates the result's lineage."""
    captured, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda rows: captured.append(rows) or checkpoint(rows)
    )
    return captured


@pytest.mark.parametrize(
    "name",
    [
        "aligned_cost_per_booking",
        "booking_lead_time",
        "booking_spend_as_of",
        "campaign_spend_allocation",
        "campaign_loss_rates",
        "canceled_slot_refills",
        "cancellation_reasons",
        "cost_change_drivers",
        "cost_per_active_booking",
        "host_double_bookings",
        "monthly_channel_rollup",
        "multi_touch_attribution",
        "net_cost_per_booking",
        "repeat_booking_cohorts",
        "rolling_cost_per_booking",
        "spend_reconciliation",
        "spend_revisions",
        "table_profile",
        "webhook_delivery_lag",
        "weekly_booking_outcomes",
        "weekly_channel_leaderboard",
    ],
)
def test_report_scans_each_table_once_without_python_udfs_or_cross_joins(
    spark, small_tables, checkpointed, name
):
    result = get_query_registry()[name](spark, small_tables)
    plan = "\n".join(map(final_plan, [*checkpointed, result]))
    scanned_tables = re.findall(r"FileScan .*?/(\w+)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_filters_do_not_duplicate_parsing_and_unused_fields_are_pruned(
    spark, small_tables
):
    inputs = Inputs(spark, small_tables)
    flat_df = silver.flatten_webhooks(
        inputs["raw_webhooks"], inputs["channel_map"], ["invitee_email", "utm_source"]
    )
    plan = final_plan(flat_df.where("utm_source <> '' AND invitee_email LIKE '%@%'"))
    revalidation_count = plan.count("from_json(StructField(suspect,")
    assert revalidation_count == 1
    assert plan.count("from_json(") - revalidation_count == 1
    assert "utm_term" not in plan
    assert "ReadSchema: struct<raw_json:string>" in plan
    assert "hashpartitioning" not in plan


def test_high_water_mark_filter_is_pushed_down(spark, warehouse, small_tables):
    table = warehouse.table(layout.SPEND_FLAT)
    table.append(spark.sql("SELECT '2025-04-01T06:00:00' AS download_timestamp"))
    new_downloads = silver.newer_downloads(
        warehouse, Inputs(spark, small_tables)["raw_campaign_data"]
    )
    plan = final_plan(silver.flatten_spend(new_downloads))
    assert "GreaterThan(download_timestamp,2025-04-01T06:00:00)" in plan


def test_channel_map_above_broadcast_threshold_is_shuffled(spark, small_tables):
    assert "BroadcastHashJoin" in final_plan(Inputs(spark, small_tables).bookings())
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in final_plan(Inputs(spark, small_tables).bookings())


def test_top_ads_applies_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(get_query_registry()["top_ad_content"](spark, small_tables)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(spark, how):
    skewed_df = spark.range(90_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    counts_df = spark.range(100).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, skew_conf):
        assert "skew=true" in final_plan(
            skew_safe_join(skewed_df, counts_df, ["key"], how).groupBy("key").sum()
        )
        assert "skew=true" not in final_plan(
            skewed_df.join(counts_df, "key", how).groupBy("key").sum()
        )


def test_merge_reads_only_stored_rows_with_matching_keys(spark, warehouse):
    table = warehouse.keyed_table(layout.MEETING_SEATS)
    table.upsert(spark.range(100).toDF("event_uri"))
    assert "Exchange" not in final_plan(table.read())
    table.upsert(spark.range(50).toDF("event_uri"))
    plan = final_plan(table.matching(spark.range(3).toDF("event_uri")))
    assert plan.rindex("Window") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_filter_keys_are_broadcast_only_below_size_limit(spark, limit, join):
    df = spark.range(20).select("id", (col("id") % 10).alias("key"))
    keys_df = spark.sql(
        "SELECT * FROM VALUES (1), (1), (4), (NULL), (77) AS wanted(key)"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = filter_by_keys(df, keys_df.select(col("key").cast("bigint")), limit)
        assert join in final_plan(result)
    assert rows_of(result) == rows_of([(1, 1), (11, 1), (4, 4), (14, 4)])


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_aggregate_is_broadcast_only_below_size_limit(spark, limit, join):
    df = spark.range(6).select((col("id") % 3).alias("key"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = lookup_small(df, df.groupBy("key").count(), ["key"], limit)
        assert join in final_plan(result)
    assert rows_of(result) == [(key, 2) for key in (0, 0, 1, 1, 2, 2)]


def test_ingest_spend_parses_manifests_once(
    spark, warehouse, small_tables, checkpointed, monkeypatch
):
    append, appended = Table.append, []
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, rows: appended.append(rows) or append(table, rows),
    )
    inputs = Inputs(spark, small_tables)
    bronze.ingest_spend(warehouse, inputs["spend_manifests"], inputs["spend_files"])
    assert ["spend_manifests" in final_plan(df) for df in checkpointed + appended] == [
        True,
        False,
        False,
    ]


def test_cancellation_model_does_not_shuffle_answers(spark, small_tables):
    plan = final_plan(
        Inputs(spark, small_tables).dated_bookings(*cancellation.BOOKING_COLUMNS)
    )
    downstream_plan = plan[: plan.index("\n", plan.index("partial_min_by"))]
    assert "left_phone" in downstream_plan and not re.search(
        r"answers#|and_answers", downstream_plan
    )


def test_adhoc_sql_parses_rarely_used_fields_only_when_referenced(spark, small_tables):
    query = get_query_registry()["adhoc_sql_query"]
    inputs = Inputs(spark, small_tables)
    assert not re.search(
        "utm_term|questions_and_answers", final_plan(query(spark, small_tables))
    )
    all_columns_df = query(spark, small_tables, "SELECT * FROM webhook_flat")
    assert_same_rows(
        all_columns_df,
        silver.flatten_webhooks(inputs["raw_webhooks"], inputs["channel_map"]),
    )


def test_schema_summary_does_not_shuffle_payloads(spark, capsys):
    payloads = [document(f"u{i}", name="x" * 10_000) for i in range(1000)]
    summary = schemas.summarize_document_schemas(
        make_input_df(spark, "raw_webhooks", make_webhook_rows(*payloads) * 2)
    )
    assert [row.documents for row in summary.collect()] == [1000]
    summary.explain("formatted")
    units = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out
    )
    assert units and set(units) <= {"B", "KiB"}


@pytest.fixture(scope="module")
def parsed_inputs(spark, awkward_tables) -> ParsedInputs:
    inputs = Inputs(spark, awkward_tables)
    warehouse = Warehouse.scratch(spark)
    live_tables.parsed_webhooks(warehouse, inputs.stream("raw_webhooks"), AVAILABLE_NOW)
    live_tables.parsed_downloads(
        warehouse, inputs.stream("raw_campaign_data"), AVAILABLE_NOW
    )
    return ParsedInputs(spark, awkward_tables, warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "booking_reconciliation",
        "daily_events_by_source",
        "form_answer_summary",
        "host_weekly_load",
        "net_cost_per_booking",
        "spend_calendar_gaps",
        "spend_revisions",
        "unmapped_event_types",
        "webhook_field_completeness",
        "webhook_missing_events",
        "webhook_nested_parse",
        "webhook_redeliveries",
        "weekly_booking_outcomes",
    ],
)
def test_parsed_inputs_match_reference_sql_without_json_parsing(
    spark, parsed_inputs, name
):
    result = get_query_registry()[name](spark, parsed_inputs)
    assert "from_json" not in final_plan(result)
    assert_same_rows(result, run_sql(parsed_inputs.folder, definitions.statement(name)))
