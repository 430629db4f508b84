"""Views of all webhook traffic, including the events and booking pages excluded from the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from bookyield.functions.text import MISSING_TAG
from bookyield.functions.times import utc_date
from bookyield.operators.keys import deduplicate_by_key
from bookyield.sources.webhooks import UNTRACKED_CHANNEL, documents, with_channel


def parse_typed_events(raw_webhooks: DataFrame) -> DataFrame:
    """Parse well-formed webhooks into typed columns with nested meeting and answers, deduplicated by source file."""
    meeting_fields = {
        "uri": "event_uri",
        "event_type": "event_type_uri",
        "start_time": "start_at",
        "end_time": "end_at",
    }
    scalar_cols = ["created_at", "invitee_uri", "rescheduled"]
    meeting_struct = struct(
        *(col(source_col).alias(field) for field, source_col in meeting_fields.items())
    )
    events = documents(
        raw_webhooks,
        "webhook_event_type",
        *scalar_cols,
        "has_meeting",
        *meeting_fields.values(),
        "answers",
    ).select(
        "source_file",
        col("webhook_event_type").alias("event"),
        *scalar_cols,
        when(col("has_meeting"), meeting_struct).alias("scheduled_event"),
        "answers",
    )
    return deduplicate_by_key(events, ["source_file"])


def daily_events(raw_webhooks: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Count stored webhooks by day, event type and channel."""
    events = documents(
        raw_webhooks, "created_at", "webhook_event_type", "event_type_uri"
    )
    return (
        with_channel(events, channel_map, "left")
        .groupBy(
            utc_date(col("created_at")).alias("event_date"),
            coalesce("webhook_event_type", lit(MISSING_TAG)).alias(
                "webhook_event_type"
            ),
            coalesce("marketing_channel", lit(UNTRACKED_CHANNEL)).alias("source"),
        )
        .agg(count("*").alias("webhooks"))
        .filter(col("event_date").isNotNull())
    )
