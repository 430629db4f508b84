"""Gold tables for dashboards: daily calls by source and cost per booking by channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
    try_divide,
    when,
)

from bookyield.functions.money import total
from bookyield.functions.times import leading_date
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.keyed import BATCH_COLUMN
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.webhooks import UNTRACKED_CHANNEL

# Silver webhook columns used to count calls and to identify quarantined bookings with no meeting date.
CALL_COLUMNS = ("marketing_campaign", "event_start_time")
UNDATED_COLUMNS = ("source_file", *CALL_COLUMNS)

# Silver spend columns that define a spend record.
SPEND_AMOUNT_COLUMNS = ("spend_date", "marketing_channel", "daily_spend")


def _meeting_day() -> Column:
    return leading_date(col("event_start_time"))


def _count_bookings(webhook_flat: DataFrame, *extra_keys: Column) -> DataFrame:
    group_keys = (
        _meeting_day().alias("booking_date"),
        col("marketing_campaign").alias("source"),
        *extra_keys,
    )
    return webhook_flat.groupBy(*group_keys).agg(count("*").alias("bookings_count"))


def _filter_dated_and_tracked(counts: DataFrame) -> DataFrame:
    return counts.filter(
        col("booking_date").isNotNull() & (col("source") != UNTRACKED_CHANNEL)
    )


def daily_calls(webhook_flat: DataFrame) -> DataFrame:
    """Count bookings by channel and meeting date, without time zone conversion. Supports streaming input."""
    return _filter_dated_and_tracked(_count_bookings(webhook_flat))


def sort_by_date_desc(calls: DataFrame) -> DataFrame:
    """Sort daily calls for display, newest first; stored tables are unordered."""
    return calls.orderBy(desc("booking_date"), "source")


def _is_aggregated(bookings: DataFrame) -> bool:
    return "bookings_count" in bookings.columns


def booking_counts(webhook_flat: DataFrame) -> DataFrame:
    """Count all bookings by channel and meeting date, or by file if undated, and materialize the result for reuse.

    Both gold tables accept these counts in place of the silver webhooks, so silver is scanned only once.
    """
    if _is_aggregated(webhook_flat):
        return webhook_flat
    undated = when(_meeting_day().isNull(), struct(*UNDATED_COLUMNS)).alias("undated")
    return materialize(_count_bookings(webhook_flat, undated))


def rebuild_daily_calls(warehouse: Warehouse, webhook_flat: DataFrame) -> DataFrame:
    """Create or replace the daily calls table and return it. Undated bookings are quarantined in a separate table."""
    counts = booking_counts(webhook_flat)
    quarantined = counts.filter(col("undated").isNotNull()).select(
        "undated.*", "bookings_count"
    )
    warehouse.table(layout.UNDATED_BOOKINGS).replace(quarantined)
    table = warehouse.table(layout.DAILY_CALLS)
    table.replace(_filter_dated_and_tracked(counts).drop("undated"))
    return sort_by_date_desc(table.read())


def add_daily_calls(
    warehouse: Warehouse, new_webhook_flat: DataFrame, batch: int
) -> DataFrame:
    """Merge a batch of bookings into the daily calls table, writing only the affected dates.

    Batch numbers must increase; replaying a batch is a no-op. Returns the full table, where
    `added_bookings` is the count added by this batch.
    """

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.withColumn("added_bookings", lit(0)).unionByName(incoming)
        return combined.groupBy("booking_date", "source").agg(
            F.sum("bookings_count").alias("bookings_count"),
            F.sum("added_bookings").alias("added_bookings"),
        )

    table = warehouse.keyed_table(layout.INCREMENTAL_DAILY_CALLS)
    table.merge(
        daily_calls(new_webhook_flat).withColumn(
            "added_bookings", col("bookings_count")
        ),
        merge_counts,
        batch,
    )
    added_in_batch = when(col(BATCH_COLUMN) == batch, col("added_bookings")).otherwise(
        0
    )
    return (
        table.read(with_batch=True)
        .withColumn("added_bookings", added_in_batch)
        .drop(BATCH_COLUMN)
    )


def select_spend_amounts(spend_flat: DataFrame) -> DataFrame:
    """Select (date, channel, amount) from silver spend rows with a non-null channel. Supports streaming input."""
    return spend_flat.filter(col("marketing_channel").isNotNull()).select(
        *SPEND_AMOUNT_COLUMNS
    )


def build_cost_entries(webhook_flat: DataFrame, spend_amounts: DataFrame) -> DataFrame:
    """Union bookings, or their `booking_counts`, with spend amounts, filling each side's missing column with null."""
    if _is_aggregated(webhook_flat):
        channel = col("source")
        call_count = col("bookings_count")
    else:
        channel = col("marketing_campaign")
        call_count = lit(1)
    calls = webhook_flat.select(
        channel.alias("marketing_channel"), call_count.alias("total_booked_calls")
    )
    spend = spend_amounts.select(
        "marketing_channel", col("daily_spend").alias("total_spend")
    )
    return calls.unionByName(spend, allowMissingColumns=True)


def sum_costs(entries: DataFrame) -> DataFrame:
    """Sum the output of `build_cost_entries`, or partial aggregates of it, by channel.

    Aggregating the union is equivalent to a full outer join of two aggregations: a channel missing bookings
    or spend gets null for that total and for its cost per booking.
    """
    return (
        entries.groupBy("marketing_channel")
        .agg(
            F.sum("total_booked_calls").alias("total_booked_calls"),
            total("total_spend").alias("total_spend"),
        )
        .withColumn("cost_per_booking", try_divide("total_spend", "total_booked_calls"))
    )


def cost_per_booking(
    webhook_flat: DataFrame, spend_flat: DataFrame, only_status: str | None = None
) -> DataFrame:
    """Compute all-time bookings, spend and cost per booking by channel, optionally filtered by invitee status.

    Silver holds every download of a file, so spend is deduplicated by (date, channel, amount). This also collapses
    legitimate equal amounts on one day, and counts both a revised amount and its original; the spend reconciliation
    quantifies the impact. `only_status` requires the unaggregated silver webhooks, not their `booking_counts`.
    """
    if only_status is not None:
        webhook_flat = webhook_flat.filter(col("invitee_status") == only_status)
    return sum_costs(
        build_cost_entries(webhook_flat, select_spend_amounts(spend_flat).distinct())
    )


def sort_by_cost_desc(costs: DataFrame) -> DataFrame:
    """Sort channels for display by descending cost per booking, nulls last."""
    return costs.orderBy(desc_nulls_last("cost_per_booking"), "marketing_channel")


def rebuild_cost_per_booking(
    warehouse: Warehouse,
    webhook_flat: DataFrame,
    spend_flat: DataFrame,
    only_status: str | None = None,
) -> DataFrame:
    """Create or replace the cost table and return it."""
    table = warehouse.table(layout.COST_PER_BOOKING)
    table.replace(cost_per_booking(webhook_flat, spend_flat, only_status))
    return sort_by_cost_desc(table.read())
