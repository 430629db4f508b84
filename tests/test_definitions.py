"""Tests that queries expressible in SQL return the same results as their reference SQL."""

from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from bookyield import definitions
from bookyield.cli import get_query_registry
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = {
    **{name: name for name in definitions.names()},
    "stream_daily_calls": "gold_daily_calls_by_source",
    "stream_cost_per_booking": "gold_cost_per_booking_by_channel",
}

EXPECTED_TYPES = ConfigParser()
EXPECTED_TYPES.read(Path(__file__).with_name("result_types.ini"))


def assert_expected_schema(name: str, result_df: DataFrame) -> None:
    if name in EXPECTED_TYPES["columns"]:
        assert (
            result_df.schema.simpleString()
            == DataType.fromDDL(EXPECTED_TYPES["columns"][name]).simpleString()
        )


@pytest.mark.parametrize(
    "name",
    [
        "booking_nowcast",
        "bronze_spend_audit",
        "bronze_webhook_compaction",
        "campaign_loss_rates",
        "landing_to_gold_refresh",
        "monthly_channel_rollup",
        "invitee_identity_clusters",
        "reschedule_chains",
        "spend_file_sample",
        "stream_invitee_sessions",
        "table_profile",
        "webhook_schema_drift",
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_tables, name):
    assert_same_rows(
        get_query_registry()[name](spark, empty_tables),
        run_sql(empty_tables, definitions.statement(name)),
    )


@pytest.mark.parametrize(
    "name", [name for name in get_query_registry() if name not in STATEMENTS]
)
def test_models_and_estimates_return_no_rows_on_empty_input(spark, empty_tables, name):
    result_df = get_query_registry()[name](spark, empty_tables)
    assert_expected_schema(name, result_df)
    assert result_df.collect() == []
