"""Silver current-state tables: the state of each booking and the spend of each file.

A merge appends the top-ranked rows of its batch without reading the target, so its cost depends only on batch size.
Rows are resolved on read by a ranking that ignores arrival order, so merges are idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, min_by, struct, when, xxhash64

from bookyield.functions.money import total
from bookyield.operators.keys import group_by_hashed_keys, filter_by_keys
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.spend import DOWNLOAD_KEY, current_spend
from bookyield.sources.webhooks import (
    CANCELED,
    CREATED,
    NO_SHOW,
    documents,
    is_event,
    with_channel,
)

_PRECEDENCE_RESOLVED_COLUMNS = ("account_id", "marketing_channel", "state")
_EARLIEST_COLUMNS = layout.BOOKING_STATE.earliest
_DOCUMENT_KEY = ["source_file", "text_hash"]

# Stored with each booking's state, so that the states from different batches can be ranked.
TIE_BREAKERS = ("precedence", *_DOCUMENT_KEY)


def _build_candidate_states(webhooks: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Map each event to a candidate state row for its booking, independently of other events."""
    events = documents(
        webhooks,
        "webhook_event_type",
        "invitee_uri",
        "event_type_uri",
        "created_at",
        "rescheduled",
    )
    valid_events = events.filter(
        is_event(CANCELED, NO_SHOW, CREATED) & col("invitee_uri").isNotNull()
    )
    state = (
        when(is_event(CREATED), "active")
        .when(is_event(NO_SHOW), "no_show")
        .when(col("rescheduled"), "rescheduled")
        .otherwise("canceled")
    )
    return with_channel(valid_events, channel_map).select(
        "invitee_uri",
        when(is_event(CANCELED), 1)
        .when(is_event(NO_SHOW), 2)
        .otherwise(3)
        .alias("precedence"),
        "source_file",
        xxhash64("raw_json").alias("text_hash"),
        "account_id",
        "marketing_channel",
        state.alias("state"),
        when(is_event(CREATED), col("created_at")).alias("booked_at"),
        when(is_event(CANCELED), col("created_at")).alias("canceled_at"),
    )


def _resolve_states(candidates: DataFrame, *extra_sort_cols: str) -> DataFrame:
    """Return one row per booking, ranked by event precedence (cancellation, no-show, creation), then by file name.

    `contested` flags a remaining tie between documents that share a file name but differ in content.
    """
    winner = F.min(
        struct(
            "precedence",
            "source_file",
            *extra_sort_cols,
            "text_hash",
            *_PRECEDENCE_RESOLVED_COLUMNS,
        )
    )
    max_tied_hash = min_by(
        "text_hash", struct("precedence", "source_file", bitwise_not("text_hash"))
    )
    has_conflict = (max_tied_hash != winner["text_hash"]).alias("contested")
    return (
        group_by_hashed_keys(candidates, "invitee_uri")
        .agg(
            winner.alias("deciding"),
            has_conflict,
            *(F.min(name).alias(name) for name in _EARLIEST_COLUMNS),
        )
        .select("invitee_uri", "deciding.*", *_EARLIEST_COLUMNS, "contested")
        .drop(*extra_sort_cols)
    )


def merge_booking_state(
    warehouse: Warehouse, webhooks: DataFrame, channel_map: DataFrame
) -> None:
    """Upsert bronze `webhooks` into the booking state table."""
    states = _resolve_states(_build_candidate_states(webhooks, channel_map)).drop(
        "contested"
    )
    warehouse.keyed_table(layout.BOOKING_STATE).upsert(states)


def read_booking_states(warehouse: Warehouse, merged_webhooks: DataFrame) -> DataFrame:
    """Read the booking states, resolving conflicts where batches reused a file name for different content.

    The lexicographically smallest raw JSON breaks the tie. The table stores and ranks by hash only, so the JSON is
    looked up in `merged_webhooks`, but only when there is a conflict. Within bronze, a file name always maps to
    the same content.
    """
    candidates = warehouse.table(layout.BOOKING_STATE).read()
    states = materialize(_resolve_states(candidates))
    conflicting_files = states.filter("contested").select("source_file")
    if not conflicting_files.isEmpty():
        raw_documents = filter_by_keys(
            merged_webhooks.select("source_file", "raw_json"), conflicting_files
        ).distinct()
        hashed = raw_documents.withColumn("text_hash", xxhash64("raw_json"))
        states = _resolve_states(
            candidates.join(hashed, _DOCUMENT_KEY, "left"), "raw_json"
        )
    return states.drop("contested", *TIE_BREAKERS)


def merge_current_spend(warehouse: Warehouse, raw_spend: DataFrame) -> None:
    """Upsert bronze downloads into the current spend table.

    A newer valid download replaces all rows for its file: new amounts are inserted, revised ones updated and
    missing ones deleted. An older or invalid download has no effect.
    """
    spend_totals = (
        current_spend(raw_spend)
        .groupBy(*DOWNLOAD_KEY, "account_id", "spend_date", "marketing_channel")
        .agg(total("spend").alias("spend"))
        .select(
            "file_url",
            "spend_date",
            "marketing_channel",
            "account_id",
            "spend",
            "download_timestamp",
        )
    )
    warehouse.keyed_table(layout.CURRENT_SPEND).upsert(spend_totals)
