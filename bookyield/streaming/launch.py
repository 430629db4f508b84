"""Registry and launcher for the live tables."""

from __future__ import annotations

from bookyield.sources.inputs import Inputs
from bookyield.streaming import live_tables
from bookyield.streaming.runner import EVERY_MINUTE

# Maps each live table name to its job and the job's input tables, in argument order.
LIVE_TABLES = {
    "parsed_webhooks": (live_tables.parsed_webhooks, ["raw_webhooks"]),
    "parsed_downloads": (live_tables.parsed_downloads, ["raw_campaign_data"]),
    "webhook_quarantine": (live_tables.webhook_quarantine, ["raw_webhooks"]),
    "spend_quarantine": (live_tables.spend_quarantine, ["raw_campaign_data"]),
    "booking_state": (live_tables.booking_state, ["raw_webhooks", "channel_map"]),
    "current_spend": (live_tables.current_spend, ["raw_campaign_data"]),
    "unique_bookings": (live_tables.unique_bookings, ["raw_webhooks", "channel_map"]),
    "live_daily_calls": (live_tables.daily_calls, ["raw_webhooks", "channel_map"]),
    "live_cost_per_booking": (
        live_tables.cost_per_booking,
        ["raw_webhooks", "raw_campaign_data", "channel_map"],
    ),
    "booking_rate": (live_tables.booking_rate, ["raw_webhooks", "channel_map"]),
    "cancellation_matches": (
        live_tables.cancellation_matches,
        ["raw_webhooks", "channel_map"],
    ),
    "invitee_sessions": (live_tables.invitee_sessions, ["raw_webhooks"]),
    "meeting_seats": (live_tables.meeting_seats, ["raw_webhooks"]),
}


def start_live_table(
    inputs: Inputs, name: str, trigger: str = EVERY_MINUTE
) -> live_tables.LiveTable:
    """Start or resume the named live table. Bronze is read as a stream and the channel map as a static snapshot."""
    job, input_tables = LIVE_TABLES[name]
    sources = (
        inputs[table] if table == "channel_map" else inputs.stream(table)
        for table in input_tables
    )
    return job(inputs.output(), *sources, trigger=trigger)
