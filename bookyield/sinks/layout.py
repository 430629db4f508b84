"""Definitions of all warehouse tables."""

from __future__ import annotations

from typing import NamedTuple


class TableSpec(NamedTuple):
    """A table definition. Tables with `partition_by` are overwrite-only; tables with a `key` support upserts.

    The current rows for a key are those that sort first by `precedence`, with ties broken by the latest batch.
    Columns in `earliest` take their minimum over all rows written for the key.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()
    # SQL template for the view over the current rows.
    shown_as: str = "SELECT * FROM {rows}"


# Invitee activity is stored as partial sessions no longer than the session gap.
# `open_until` is a partial session's end time plus the gap.
_MERGED_SESSIONS_SQL = """
    SELECT email, min(first_at) AS first_at, max(last_at) AS last_at,
        sum(creations) AS creations, sum(cancellations) AS cancellations
    FROM (
        SELECT *, count_if(after_pause) OVER (PARTITION BY email ORDER BY period) AS session
        FROM (
            SELECT *, first_at > lag(open_until) OVER (PARTITION BY email ORDER BY period) AS after_pause FROM {rows}
        )
    )
    GROUP BY email, session
"""

# Raw documents, failed downloads and quarantined records.
RAW_WEBHOOKS = TableSpec("bronze", "raw_webhooks")
COMPACTED_WEBHOOKS = TableSpec(
    "bronze", "raw_webhooks_compacted", partition_by=("arrival_month",)
)
RAW_SPEND = TableSpec("bronze", "raw_campaign_data")
FAILED_DOWNLOADS = TableSpec("bronze", "failed_downloads")
WEBHOOK_QUARANTINE = TableSpec("bronze", "webhook_quarantine")
SPEND_QUARANTINE = TableSpec("bronze", "spend_quarantine")

# Flattened documents and the current state derived from them.
WEBHOOK_FLAT = TableSpec("silver", "webhook_flat")
SPEND_FLAT = TableSpec("silver", "campaign_spend_flat")
SPEND_REJECTS = TableSpec("silver", "campaign_spend_rejects")
BOOKING_STATE = TableSpec(
    "silver",
    "booking_state",
    key=("invitee_uri",),
    precedence=("precedence", "source_file", "text_hash"),
    earliest=("booked_at", "canceled_at"),
)
CURRENT_SPEND = TableSpec(
    "silver",
    "current_spend",
    key=("file_url",),
    precedence=("download_timestamp DESC",),
)
CONTACT_HISTORY = TableSpec("silver", "contact_history")
SALVAGED_WEBHOOKS = TableSpec("silver", "salvaged_webhooks")

# Dashboard metrics, written by batch jobs.
DAILY_CALLS = TableSpec("gold", "daily_calls_by_source")
UNDATED_BOOKINGS = TableSpec("gold", "undated_bookings")
INCREMENTAL_DAILY_CALLS = TableSpec(
    "gold", "incremental_daily_calls", key=("booking_date", "source")
)
COST_PER_BOOKING = TableSpec("gold", "cost_per_booking_by_channel")
DAILY_AUDIENCES = TableSpec("gold", "daily_audiences")
EXPORTED_CONVERSIONS = TableSpec("gold", "exported_conversions")

# Tables written by streaming jobs.
PARSED_WEBHOOKS = TableSpec("silver", "parsed_webhooks")
PARSED_DOWNLOADS = TableSpec("silver", "parsed_downloads")
UNIQUE_BOOKINGS = TableSpec("silver", "unique_bookings")
BOOKING_MOMENTS = TableSpec("silver", "booking_moments")
SEAT_CHANGES = TableSpec("silver", "seat_changes")
CANCELLATION_MATCHES = TableSpec("gold", "cancellation_matches")
LIVE_DAILY_CALLS = TableSpec("gold", "live_daily_calls", key=("booking_date", "source"))
LIVE_COST_PER_BOOKING = TableSpec(
    "gold", "live_cost_per_booking", key=("marketing_channel",)
)
BOOKING_RATE = TableSpec(
    "gold", "booking_rate", key=("window_start", "marketing_channel")
)
INVITEE_SESSIONS = TableSpec(
    "gold", "invitee_sessions", key=("email", "period"), shown_as=_MERGED_SESSIONS_SQL
)
MEETING_SEATS = TableSpec("gold", "meeting_seats", key=("event_uri",))

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, TableSpec)
)
