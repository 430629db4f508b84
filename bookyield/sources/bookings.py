"""Bookings built from webhooks, deduplicated to one row per `invitee_uri`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from bookyield.functions.times import utc_date
from bookyield.operators.keys import group_by_hashed_keys
from bookyield.sources.webhooks import (
    CANCELED,
    CREATED,
    NO_SHOW,
    creations,
    documents,
    is_event,
    with_channel,
)


def _outcome_aggregates() -> dict[str, tuple[Column, list[str]]]:
    """Map each booking outcome to its aggregate expression and required input fields."""
    is_cancellation = is_event(CANCELED)
    return {
        "canceled": (bool_or(is_cancellation), []),
        "canceled_at": (
            F.min(when(is_cancellation, col("created_at"))),
            ["created_at"],
        ),
        # Requires an `arrival` sequence number on the input rows.
        "canceled_in": (F.min(when(is_cancellation, col("arrival"))), ["arrival"]),
        # A rescheduled booking also counts as canceled.
        "moved": (
            bool_or(is_cancellation & col("rescheduled").eqNullSafe(True)),
            ["rescheduled"],
        ),
        "no_show": (bool_or(is_event(NO_SHOW)), []),
    }


def bookings(
    webhooks_df: DataFrame, channel_map_df: DataFrame | None, *column_names: str
) -> DataFrame:
    """Return one row per booking, using the creation event with the smallest `source_file`.

    `column_names` can be webhook fields, bronze columns or the outcomes `canceled`, `canceled_at`, `canceled_in`,
    `moved` and `no_show`. If `channel_map_df` is given, only creation events on mapped booking pages are used and
    `marketing_channel` is added; if it is None, all booking pages are included.

    Deduplication and outcomes share a single aggregation, so bronze is parsed once and any number of
    redeliveries of a booking are combined map-side, before the shuffle.
    """
    outcomes = {
        name: outcome
        for name, outcome in _outcome_aggregates().items()
        if name in column_names
    }
    creation_columns = [
        name for name in dict.fromkeys(column_names) if name not in outcomes
    ]
    outcome_fields = (field for _, fields in outcomes.values() for field in fields)
    parse = documents if outcomes else creations
    events_df = parse(
        webhooks_df,
        "webhook_event_type",
        "invitee_uri",
        "event_type_uri",
        *creation_columns,
        *outcome_fields,
    )
    is_creation = is_event(CREATED)
    if channel_map_df is not None:
        events_df = with_channel(events_df, channel_map_df, "left")
        is_creation &= col("marketing_channel").isNotNull()
        creation_columns.append("marketing_channel")
    is_relevant = is_creation | is_event(CANCELED, NO_SHOW) if outcomes else is_creation
    return (
        group_by_hashed_keys(
            events_df.filter(col("invitee_uri").isNotNull() & is_relevant),
            "invitee_uri",
        )
        .agg(
            min_by(
                struct(*creation_columns), when(is_creation, col("source_file"))
            ).alias("creation"),
            *(aggregate.alias(name) for name, (aggregate, _) in outcomes.items()),
        )
        .filter(col("creation").isNotNull())
        .select("invitee_uri", "creation.*", *outcomes)
    )


def dated_bookings(
    webhooks_df: DataFrame, channel_map_df: DataFrame | None, *column_names: str
) -> DataFrame:
    """Return the `bookings` with a valid `created_at`, adding its UTC date as `day`."""
    return (
        bookings(webhooks_df, channel_map_df, "created_at", *column_names)
        .filter(col("created_at").isNotNull())
        .withColumn("day", utc_date(col("created_at")))
    )
