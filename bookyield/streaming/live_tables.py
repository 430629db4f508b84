"""Tables updated incrementally from the bronze streams. Results are independent of row order, batching and restarts.

Each job takes bronze as a streaming DataFrame, starts its streaming queries and returns a `LiveTable`.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from bookyield.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    periods_since_epoch,
)
from bookyield.plans import current_state, gold, silver
from bookyield.quality import spend as spend_checks
from bookyield.quality import webhooks as webhook_checks
from bookyield.sinks import layout
from bookyield.sinks.keyed import KeyedTable
from bookyield.sinks.tables import Table
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.spend import with_lines
from bookyield.sources.webhooks import (
    CANCELED,
    COMMON_FIELDS,
    CREATED,
    documents,
    is_event,
    get_tracked_creations,
    with_channel,
    with_fields,
)
from bookyield.streaming.runner import (
    EVERY_MINUTE,
    append_to,
    first_seen,
    reduce_into,
    for_each_batch,
    upsert_into,
)

UNIQUE_BOOKING_COLUMNS = (
    "invitee_uri",
    "marketing_campaign",
    "webhook_received_at",
    "invitee_email",
    "event_start_time",
)

_MICROSECOND = timedelta(microseconds=1)


class LiveTable(NamedTuple):
    """A table and the streaming queries that keep it up to date."""

    table: Table | KeyedTable
    streams: list[StreamingQuery]

    def read(self) -> DataFrame:
        return self.table.read()

    def stop(self) -> None:
        for stream in self.streams:
            stream.stop()


def parsed_webhooks(
    warehouse: Warehouse, webhooks: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Append every bronze webhook row, replacing `raw_json` with the parsed `COMMON_FIELDS`.

    Parsing dominates the cost of a report. With this table each document is parsed only once, and reports
    read only the columns they need. It stores no channels, so channel map changes do not require a rebuild.
    """
    table = warehouse.table(layout.PARSED_WEBHOOKS)
    parsed = with_fields(webhooks, *COMMON_FIELDS).drop("raw_json")
    return LiveTable(table, [append_to(table, parsed, trigger, rebalance=False)])


def parsed_downloads(
    warehouse: Warehouse, raw_spend: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Append every bronze spend row, replacing `raw_json` with the parsed `lines`, like `parsed_webhooks`."""
    table = warehouse.table(layout.PARSED_DOWNLOADS)
    return LiveTable(
        table,
        [
            append_to(
                table, with_lines(raw_spend).drop("raw_json"), trigger, rebalance=False
            )
        ],
    )


def webhook_quarantine(
    warehouse: Warehouse, webhooks: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Quarantine invalid webhooks as they arrive, so that each is validated once instead of on every run."""

    def validate_batch(batch_df: DataFrame, _: int) -> None:
        webhook_checks.quarantine_webhooks(warehouse, batch_df)

    table = warehouse.table(layout.WEBHOOK_QUARANTINE)
    return LiveTable(table, [for_each_batch(table, webhooks, validate_batch, trigger)])


def spend_quarantine(
    warehouse: Warehouse, raw_spend: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Quarantine invalid spend documents and lines as they arrive."""

    def validate_batch(batch_df: DataFrame, _: int) -> None:
        spend_checks.quarantine_spend(warehouse, batch_df)

    table = warehouse.table(layout.SPEND_QUARANTINE)
    return LiveTable(table, [for_each_batch(table, raw_spend, validate_batch, trigger)])


def booking_state(
    warehouse: Warehouse,
    webhooks: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
) -> LiveTable:
    """Merge the warehouse's own bronze webhook stream into the booking state table."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        current_state.merge_booking_state(warehouse, batch_df, channel_map)

    table = warehouse.keyed_table(layout.BOOKING_STATE)
    return LiveTable(table, [for_each_batch(table, webhooks, merge_batch, trigger)])


def current_spend(
    warehouse: Warehouse, raw_spend: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Merge the bronze download stream into the current spend table."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        current_state.merge_current_spend(warehouse, batch_df)

    table = warehouse.keyed_table(layout.CURRENT_SPEND)
    return LiveTable(table, [for_each_batch(table, raw_spend, merge_batch, trigger)])


def unique_bookings(
    warehouse: Warehouse,
    webhooks: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
) -> LiveTable:
    """Append each booking to silver as it arrives, deduplicating redeliveries no matter how late they are."""
    table = warehouse.table(layout.UNIQUE_BOOKINGS)
    flattened = silver.flatten_webhooks(webhooks, channel_map, UNIQUE_BOOKING_COLUMNS)
    deduplicated = first_seen(flattened.filter(col("invitee_uri").isNotNull()))
    return LiveTable(table, [append_to(table, deduplicated, trigger, "update")])


def daily_calls(
    warehouse: Warehouse,
    webhooks: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
) -> LiveTable:
    """Maintain call counts per meeting day and channel, using the same definition as the gold rebuild."""
    table = warehouse.keyed_table(layout.LIVE_DAILY_CALLS)
    counts = gold.daily_calls(
        silver.flatten_webhooks(webhooks, channel_map, gold.CALL_COLUMNS)
    )
    return LiveTable(table, [upsert_into(table, counts, trigger)])


def cost_per_booking(
    warehouse: Warehouse,
    webhooks: DataFrame,
    raw_spend: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
) -> LiveTable:
    """Maintain each channel's cost per booking as new bookings or spend records arrive."""
    table = warehouse.keyed_table(layout.LIVE_COST_PER_BOOKING)
    entries = gold.build_cost_entries(
        silver.flatten_webhooks(webhooks, channel_map, ["marketing_campaign"]),
        first_seen(gold.select_spend_amounts(silver.flatten_spend(raw_spend))),
    )
    return LiveTable(table, [reduce_into(table, entries, gold.sum_costs, trigger)])


def booking_rate(
    warehouse: Warehouse,
    webhooks: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> LiveTable:
    """Count each channel's bookings, and the rebookings among them, in sliding windows over booking time."""
    table = warehouse.keyed_table(layout.BOOKING_RATE)
    counts = (
        get_tracked_creations(webhooks, channel_map, "created_at", "old_invitee_uri")
        .groupBy(window("created_at", length, slide), "marketing_channel")
        .agg(count("*").alias("bookings"), count("old_invitee_uri").alias("rebookings"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    return LiveTable(table, [upsert_into(table, counts, trigger)])


def join_cancellations(events: DataFrame, within: timedelta, lanes: int) -> DataFrame:
    """Join each creation to the cancellations of the same booking that follow within the given interval.

    Spark cannot split a hot key in a stream-stream join, so the join key is salted. Creations are hashed by timestamp
    into `lanes` salt buckets and each cancellation is replicated to all of them, so every pair matches exactly once.
    """
    if lanes < 1:
        raise ValueError("There must be at least one lane.")
    period_seconds = int(within.total_seconds()) + 1
    period = periods_since_epoch(col("created_at"), period_seconds)
    bookings = events.filter(is_event(CREATED)).select(
        "invitee_uri",
        period.alias("period"),
        "marketing_channel",
        col("created_at").alias("booked_at"),
    )
    # A match is in the cancellation's period or the previous one, so joining on period spreads a hot URI over tasks.
    cancellations = events.filter(is_event(CANCELED)).select(
        "invitee_uri",
        explode(array(period - 1, period)).alias("period"),
        col("created_at").alias("canceled_at"),
    )
    bookings = bookings.withColumn("lane", pmod(F.hash("booked_at"), lit(lanes)))
    cancellations = cancellations.withColumn(
        "lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    micros_to_cancel = micros_between(col("booked_at"), col("canceled_at"))
    return (
        bookings.join(cancellations, ["invitee_uri", "period", "lane"])
        .filter(micros_to_cancel.between(0, within // _MICROSECOND))
        .withColumn("minutes_to_cancel", floor(micros_to_cancel / MICROS_PER_MINUTE))
        .drop("period", "lane")
    )


def cancellation_matches(
    warehouse: Warehouse,
    webhooks: DataFrame,
    channel_map: DataFrame,
    trigger: str = EVERY_MINUTE,
    within: timedelta = timedelta(days=7),
    lanes: int = 4,
) -> LiveTable:
    """Append each booking that is canceled within the given interval, regardless of which event arrives first.

    One query parses bronze and stores the deduplicated creations and cancellations. A second self-joins that narrow
    table, which avoids parsing twice and fan-out from redeliveries. `lanes` is the number of salt buckets: a higher
    value spreads a hot URI over more tasks, but keeps more copies of each cancellation in the state store. Both
    `lanes` and `within` must stay the same for the lifetime of the table.
    """
    events = documents(
        webhooks, "webhook_event_type", "invitee_uri", "event_type_uri", "created_at"
    )
    channel = when(is_event(CREATED), col("marketing_channel"))
    booking_events = (
        with_channel(
            events.dropna(subset=["invitee_uri", "created_at"]), channel_map, "left"
        )
        .filter(channel.isNotNull() | is_event(CANCELED))
        .select(
            "webhook_event_type",
            "invitee_uri",
            channel.alias("marketing_channel"),
            "created_at",
        )
    )
    events_table = warehouse.table(layout.BOOKING_MOMENTS)
    events_query = append_to(
        events_table, first_seen(booking_events), trigger, "update"
    )
    table = warehouse.table(layout.CANCELLATION_MATCHES)
    matches = join_cancellations(events_table.stream(), within, lanes)
    return LiveTable(table, [events_query, append_to(table, matches, trigger)])


def invitee_sessions(
    warehouse: Warehouse,
    webhooks: DataFrame,
    trigger: str = EVERY_MINUTE,
    gap: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Sessionize each person's bookings and cancellations; a late event may merge two sessions.

    Spark's session windows emit a session only after a watermark closes it. Events in the same period of length
    `gap` always share a session, so the query keeps partial aggregates per person and period, which are merged
    on read. Each micro-batch writes only the affected periods, even for an email address that is a hot key.
    """
    events = documents(webhooks, "webhook_event_type", "person", "created_at").filter(
        is_event(CREATED, CANCELED)
    )
    period = periods_since_epoch(col("created_at"), int(gap.total_seconds()))
    partial_sessions = (
        events.dropna(subset=["person", "created_at"])
        .groupBy(col("person").alias("email"), period.alias("period"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            timestamp_micros(
                unix_micros(F.max("created_at")) + gap // _MICROSECOND
            ).alias("open_until"),
            count_if(is_event(CREATED)).alias("creations"),
            count_if(is_event(CANCELED)).alias("cancellations"),
        )
    )
    table = warehouse.keyed_table(layout.INVITEE_SESSIONS)
    return LiveTable(table, [upsert_into(table, partial_sessions, trigger)])


def meeting_seats(
    warehouse: Warehouse, webhooks: DataFrame, trigger: str = EVERY_MINUTE
) -> LiveTable:
    """Maintain the number of seats taken in each meeting, even when cancellations arrive before their bookings.

    Seats taken is the number of distinct invitees seen in either event, minus those who canceled. One query
    deduplicates by seat and emits count deltas, so a large meeting does not cause skew. A second keeps running
    totals in its state and upserts the meetings that changed; neither reads the target table.
    """
    seat_key = ["event_uri", "invitee_uri"]
    fact_type = col("fact")
    events = (
        documents(webhooks, "webhook_event_type", *seat_key)
        .filter(is_event(CREATED, CANCELED))
        .dropna(subset=seat_key)
    )
    facts = first_seen(
        events.select(
            *seat_key,
            explode(array("webhook_event_type", lit("heard_of"))).alias("fact"),
        )
    )
    booked, canceled, seen = (
        (fact_type == name).cast("int") for name in (CREATED, CANCELED, "heard_of")
    )
    deltas = {"booked": booked, "canceled": canceled, "seats_taken": seen - canceled}

    changes_table = warehouse.table(layout.SEAT_CHANGES)
    table = warehouse.keyed_table(layout.MEETING_SEATS)
    changes_query = append_to(
        changes_table,
        facts.withColumns(deltas).select("event_uri", *deltas),
        trigger,
        "update",
    )
    totals = (
        changes_table.stream()
        .groupBy("event_uri")
        .agg(*(F.sum(name).alias(name) for name in deltas))
    )
    return LiveTable(table, [changes_query, upsert_into(table, totals, trigger)])
