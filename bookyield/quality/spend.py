"""Quality checks for bronze spend: invalid lines, revisions, date gaps, unmatched channels and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    exists,
    lead,
    lit,
    posexplode,
    stack,
    transform,
    when,
)

from bookyield.functions.money import total
from bookyield.functions.parsing import pushdown_barrier, parse_list
from bookyield.functions.times import format_year_month
from bookyield.operators.keys import deduplicate_by_key
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.spend import (
    DOWNLOAD_KEY,
    document_error_reason,
    build_download_history,
    get_latest_downloads,
    line_fault,
    filter_valid_downloads,
    explode_valid_lines,
    with_likely_channel,
    with_lines,
)

_SPEND_KEY = ["spend_date", "marketing_channel"]


def find_invalid_spend(raw_spend: DataFrame) -> DataFrame:
    """Find records silver would drop or leave null: invalid lines (1-based) and documents with no lines (line 0)."""
    has_lines = document_error_reason().isNull()
    error_reasons = when(has_lines, transform("lines", line_fault)).otherwise(
        array(document_error_reason())
    )
    raw_texts = when(has_lines, parse_list(col("raw_json"), "string")).otherwise(
        array("raw_json")
    )
    invalid_downloads = (
        with_lines(raw_spend)
        .withColumn("reason", pushdown_barrier(error_reasons))
        .filter(exists("reason", lambda reason: reason.isNotNull()))
        .select(
            *DOWNLOAD_KEY,
            has_lines.cast("int").alias("first_number"),
            "reason",
            raw_texts.alias("raw_text"),
        )
    )
    return (
        deduplicate_by_key(invalid_downloads, DOWNLOAD_KEY)
        .select(
            *DOWNLOAD_KEY,
            "first_number",
            posexplode(arrays_zip("reason", "raw_text")).alias("index", "line"),
        )
        .select(
            *DOWNLOAD_KEY,
            (col("first_number") + col("index")).alias("line_number"),
            "line.*",
        )
        .filter(col("reason").isNotNull())
    )


def quarantine_spend(warehouse: Warehouse, raw_spend: DataFrame) -> DataFrame:
    """Append invalid lines and documents that are not yet quarantined, and return the quarantine table."""
    table = warehouse.table(layout.SPEND_QUARANTINE)
    table.append_missing(find_invalid_spend(raw_spend), DOWNLOAD_KEY)
    return table.read()


def find_revisions(raw_spend: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find spend amounts added, removed or changed between consecutive valid downloads of a file.

    Whole documents are compared first, so only the few that differ are exploded and aggregated.
    """
    stacked_versions = stack(
        lit(2), lit(False), col("old_lines"), lit(True), col("lines")
    )
    changed_downloads = (
        build_download_history(
            filter_valid_downloads(raw_spend).drop("account_id"),
            previous={"old_lines": col("lines")},
        )
        .filter(col("old_lines") != col("lines"))
        .select(*DOWNLOAD_KEY, stacked_versions.alias("is_new", "lines"))
    )
    old_spend = col("old_spend")
    new_spend = col("new_spend")
    return (
        explode_valid_lines(changed_downloads)
        .groupBy(*DOWNLOAD_KEY, *_SPEND_KEY)
        .agg(
            total(when(~col("is_new"), col("spend"))).alias("old_spend"),
            total(when(col("is_new"), col("spend"))).alias("new_spend"),
        )
        .filter(
            old_spend.isNull()
            | new_spend.isNull()
            | (F.abs(new_spend - old_spend) > tolerance)
        )
    )


def find_calendar_gaps(raw_spend: DataFrame) -> DataFrame:
    """Find gaps between spend dates, per account and channel, where no download has a valid line."""
    series_keys = ["account_id", "marketing_channel"]
    next_spend_date = lead("spend_date").over(
        Window.partitionBy(*series_keys).orderBy("spend_date")
    )
    return (
        explode_valid_lines(with_lines(raw_spend))
        .select(*series_keys, "spend_date")
        .distinct()
        .withColumn("next_covered", next_spend_date)
        .select(
            *series_keys,
            date_add("spend_date", 1).alias("gap_start"),
            date_sub("next_covered", 1).alias("gap_end"),
            (datediff("next_covered", "spend_date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def reconcile_spend(raw_spend: DataFrame) -> DataFrame:
    """Compare monthly spend per channel summed over all loaded lines, distinct amounts and latest downloads."""
    valid_downloads = materialize(filter_valid_downloads(raw_spend))
    distinct_amounts = (
        explode_valid_lines(valid_downloads)
        .groupBy(*_SPEND_KEY, col("spend").alias("distinct_spend"))
        .agg(total("spend").alias("loaded_spend"))
    )
    current_spend = explode_valid_lines(get_latest_downloads(valid_downloads)).select(
        *_SPEND_KEY, col("spend").alias("current_spend")
    )
    metrics = ("loaded_spend", "distinct_spend", "current_spend")
    return (
        distinct_amounts.unionByName(current_spend, allowMissingColumns=True)
        .groupBy(
            format_year_month(col("spend_date")).alias("spend_month"),
            "marketing_channel",
        )
        .agg(*(coalesce(total(metric), lit(0.0)).alias(metric) for metric in metrics))
    )


def find_unmatched_channels(
    current_spend: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Summarize spend whose channel is missing from the channel map and so never joins to a booking.

    `likely_channel` is the mapped channel, if any, that differs only in case or surrounding spaces. Its
    cost per booking is understated because it excludes this spend.
    """
    mapped_channels = channel_map.select(
        col("marketing_campaign").alias("marketing_channel")
    )
    unmatched = (
        current_spend.join(mapped_channels, "marketing_channel", "left_anti")
        .groupBy("marketing_channel")
        .agg(
            count_distinct("account_id").alias("accounts"),
            total("spend").alias("spend"),
            F.min("spend_date").alias("first_date"),
            F.max("spend_date").alias("last_date"),
        )
    )
    return with_likely_channel(unmatched, channel_map)
