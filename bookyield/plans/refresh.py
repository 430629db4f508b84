"""Scheduled pipeline that ingests pending files and rebuilds both gold tables.

A failed stage raises, and later stages do not run. Each stage derives its progress from persisted state,
so a rerun resumes the job without duplicating rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from bookyield.plans import bronze, gold, silver
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.compacted import read_stored_webhooks
from bookyield.streaming import live_tables
from bookyield.streaming.ingest import ingest_webhooks
from bookyield.streaming.runner import AVAILABLE_NOW


class GoldTables(NamedTuple):
    """The rebuilt gold tables, sorted for display."""

    daily_calls: DataFrame
    cost_per_booking: DataFrame


def bootstrap_from_history(
    warehouse: Warehouse, raw_webhooks: DataFrame, raw_spend: DataFrame
) -> None:
    """Import bronze rows that were ingested elsewhere and backfill their spend into silver. Idempotent."""
    bronze.import_history(warehouse, raw_webhooks, raw_spend)
    if not warehouse.table(layout.SPEND_FLAT).exists():
        silver.append_spend(warehouse, raw_spend, silver.all_downloads)


def rebuild(
    warehouse: Warehouse,
    channel_map: DataFrame,
    selector: silver.Selector = silver.newer_downloads,
    only_status: str | None = None,
    parsed: bool = False,
) -> GoldTables:
    """Update silver from the stored bronze tables and rebuild gold.

    `selector` chooses the spend downloads to append, and `only_status` filters the bookings in the cost table. With
    `parsed`, webhooks are read from the live table of parsed webhooks, which avoids reparsing the history.
    """
    webhooks = (
        warehouse.table(layout.PARSED_WEBHOOKS).read()
        if parsed
        else read_stored_webhooks(warehouse)
    )
    webhook_flat = silver.rebuild_webhooks(warehouse, webhooks, channel_map)
    spend_flat = silver.append_spend(
        warehouse, warehouse.table(layout.RAW_SPEND).read(), selector
    )
    counts = gold.booking_counts(webhook_flat)
    bookings = counts if only_status is None else webhook_flat
    return GoldTables(
        gold.rebuild_daily_calls(warehouse, counts),
        gold.rebuild_cost_per_booking(warehouse, bookings, spend_flat, only_status),
    )


def refresh(
    warehouse: Warehouse,
    landing_stream: DataFrame,
    spend_runs: DataFrame,
    spend_responses: DataFrame,
    channel_map: DataFrame,
    parsed: bool = False,
    log_fn: bronze.LogFn | None = None,
) -> GoldTables:
    """Ingest the pending webhooks and spend files, audit bronze spend, and run `rebuild`.

    With `parsed`, the parsed webhooks table is updated incrementally first, so each run parses only new webhooks.
    """
    ingest_webhooks(warehouse, landing_stream, AVAILABLE_NOW)
    bronze.ingest_spend(warehouse, spend_runs, spend_responses, log_fn)
    if parsed:
        live_tables.parsed_webhooks(
            warehouse, warehouse.table(layout.RAW_WEBHOOKS).stream(), AVAILABLE_NOW
        )
    return rebuild(warehouse, channel_map, parsed=parsed)
