"""Ad hoc SQL queries over the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bookyield.operators.reuse import materialize
from bookyield.plans import gold, silver
from bookyield.sources.webhooks import FIELDS, with_optional_fields

# Invitee, event and timestamp fields, which are sufficient for most queries.
_CORE_FIELDS = (
    "webhook_received_at",
    "webhook_event_type",
    "invitee_uri",
    "invitee_email",
    "event_type_uri",
    "event_start_time",
)


def _webhook_flat(raw_webhooks: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Build silver webhooks, parsing non-core fields only when a query references one of them."""
    optional_fields = [
        name
        for name in silver.WEBHOOK_COLUMNS
        if name in FIELDS and name not in _CORE_FIELDS
    ]
    core_columns = [
        name for name in silver.WEBHOOK_COLUMNS if name not in optional_fields
    ]
    flattened = silver.flatten_webhooks(
        raw_webhooks, channel_map, [*core_columns, "raw_json"]
    )
    return with_optional_fields(flattened, *optional_fields).select(
        *silver.WEBHOOK_COLUMNS
    )


def _build_gold_tables(
    webhook_flat: DataFrame, spend_flat: DataFrame
) -> dict[str, DataFrame]:
    return {
        "daily_calls_by_source": gold.daily_calls(webhook_flat),
        "cost_per_booking_by_channel": gold.cost_per_booking(webhook_flat, spend_flat),
    }


def build_derived_tables(
    raw_webhooks: DataFrame, raw_spend: DataFrame, channel_map: DataFrame
) -> dict[str, DataFrame]:
    """Return the main tables keyed by short name, lazily derived from bronze without a warehouse."""
    webhook_flat = _webhook_flat(raw_webhooks, channel_map)
    spend_flat = silver.flatten_spend(raw_spend)
    return {
        "raw_webhooks": raw_webhooks,
        "raw_campaign_data": raw_spend,
        "webhook_flat": webhook_flat,
        "campaign_spend_flat": spend_flat,
        **_build_gold_tables(webhook_flat, spend_flat),
    }


def run_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register `tables` as temporary views and return the statement's result without collecting it.

    A syntax error or an unknown table or column raises `AnalysisException` immediately.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _profile_table(
    name: str, df: DataFrame, column_count: int, copies: Column | int = 1
) -> DataFrame:
    total_rows = coalesce(F.sum(lit(copies)), lit(0))
    return df.agg(lit(name), total_rows, lit(column_count)).toDF(
        "table_name", "total_rows", "total_columns"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table or query result."""
    return reduce(
        DataFrame.union,
        (_profile_table(name, df, len(df.columns)) for name, df in tables.items()),
    )


def profile_derived_tables(
    raw_webhooks: DataFrame, raw_spend: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Profile the silver and gold tables of `build_derived_tables`, parsing each bronze table only once.

    Duplicates do not affect gold row counts, so silver is grouped and counted by the columns that gold reads.
    These aggregates are reused for all four row counts.
    """
    spend_flat = silver.flatten_spend(raw_spend)
    webhook_flat = silver.flatten_webhooks(raw_webhooks, channel_map, gold.CALL_COLUMNS)
    call_counts = materialize(webhook_flat.groupBy(*gold.CALL_COLUMNS).count())
    spend_counts = materialize(spend_flat.groupBy(*gold.SPEND_AMOUNT_COLUMNS).count())
    return (
        _profile_table(
            "webhook_flat",
            call_counts,
            len(silver.WEBHOOK_COLUMNS),
            copies=col("count"),
        )
        .union(
            _profile_table(
                "campaign_spend_flat",
                spend_counts,
                len(spend_flat.columns),
                copies=col("count"),
            )
        )
        .union(profile_tables(_build_gold_tables(call_counts, spend_counts)))
    )
