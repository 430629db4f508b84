"""Silver tables: bronze documents flattened into columns, preserving source values and duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, when

from bookyield.operators.keys import deduplicate_by_key, filter_by_keys
from bookyield.operators.reuse import cached, materialize, compute_aggregates
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.spend import DOWNLOAD_KEY, document_error_reason, with_lines
from bookyield.sources.webhooks import UNTRACKED_CHANNEL, creations, with_channel

# Selects the bronze downloads that a run appends to a warehouse's silver spend table.
Selector = Callable[[Warehouse, DataFrame], DataFrame]

# The columns of the silver webhook table, in order.
WEBHOOK_COLUMNS = (
    "webhook_received_at",
    "webhook_created_by",
    "webhook_event_type",
    "invitee_email",
    "invitee_first_name",
    "invitee_last_name",
    "invitee_full_name",
    "invitee_status",
    "invitee_timezone",
    "is_rescheduled",
    "event_uri",
    "event_name",
    "event_start_time",
    "event_end_time",
    "event_status",
    "event_type_uri",
    "marketing_campaign",
    "phone_number",
    "utm_campaign",
    "utm_source",
    "utm_medium",
    "utm_content",
    "utm_term",
    "cancel_url",
    "reschedule_url",
    "invitee_uri",
    "source_file",
    "file_size_bytes",
    "s3_last_modified",
)

# The high-water mark of an empty table.
INITIAL_WATERMARK = "1900-01-01"

_SPEND_LINEAGE_COLUMNS = (
    "source_file",
    "file_url",
    "file_size_bytes",
    "download_timestamp",
)


def flatten_webhooks(
    raw_webhooks: DataFrame,
    channel_map: DataFrame,
    columns: Sequence[str] = WEBHOOK_COLUMNS,
    keep_untracked: bool = False,
) -> DataFrame:
    """Return one row per creation event on a mapped booking page. Supports streaming input.

    Only the fields needed for `columns` are parsed. With `keep_untracked`, events on unmapped pages are kept
    and assigned the channel 'other'.
    """
    fields = [name for name in columns if name != "marketing_campaign"]
    creation_events = creations(raw_webhooks, "event_type_uri", *fields)
    return (
        with_channel(
            creation_events, channel_map, "left" if keep_untracked else "inner"
        )
        .withColumn(
            "marketing_campaign", coalesce("marketing_channel", lit(UNTRACKED_CHANNEL))
        )
        .select(*columns)
    )


def rebuild_webhooks(
    warehouse: Warehouse, raw_webhooks: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Create or replace the silver webhook table and return it. Channel mapping changes apply retroactively."""
    table = warehouse.table(layout.WEBHOOK_FLAT)
    table.replace(flatten_webhooks(raw_webhooks, channel_map))
    return table.read()


def _explode_lines(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        inline("lines").alias("spend_date", "marketing_channel", "daily_spend"),
        *_SPEND_LINEAGE_COLUMNS,
    )


def flatten_spend(raw_spend: DataFrame) -> DataFrame:
    """Explode each download into one row per line item, skipping unparseable documents. Supports streaming input."""
    return _explode_lines(with_lines(raw_spend))


def all_downloads(warehouse: Warehouse, raw_spend: DataFrame) -> DataFrame:
    """Select all downloads for the initial load. Raises `ValueError` if the silver spend table already exists."""
    table = warehouse.table(layout.SPEND_FLAT)
    if table.exists():
        raise ValueError(
            f"{table.name} exists; loading everything again would double its rows."
        )
    return raw_spend


def filter_after_watermark(
    raw_spend: DataFrame, spend_flat: DataFrame | None
) -> DataFrame:
    """Return the downloads strictly newer than the latest timestamp in `spend_flat`, compared as strings."""
    watermark = (
        None
        if spend_flat is None
        else compute_aggregates(spend_flat, mark=F.max("download_timestamp"))["mark"]
    )
    return raw_spend.filter(
        col("download_timestamp")
        > (INITIAL_WATERMARK if watermark is None else watermark)
    )


def newer_downloads(warehouse: Warehouse, raw_spend: DataFrame) -> DataFrame:
    """Select the downloads newer than silver's high-water mark, its latest download timestamp.

    The mark is a string literal in the query plan, so the scan can skip older files using their statistics. The
    trade-off is that late-arriving downloads, and those with a timestamp equal to the mark, are never selected.
    """
    table = warehouse.table(layout.SPEND_FLAT)
    return filter_after_watermark(raw_spend, table.read() if table.exists() else None)


def missing_downloads(warehouse: Warehouse, raw_spend: DataFrame) -> DataFrame:
    """Select and deduplicate the downloads that silver has neither loaded nor rejected, regardless of timestamp.

    This requires a shuffle of all download keys. Documents are fetched afterwards, for the missing keys only.
    """
    tables = [
        warehouse.table(spec) for spec in (layout.SPEND_FLAT, layout.SPEND_REJECTS)
    ]
    processed = [
        table.read().select(*DOWNLOAD_KEY, lit(True))
        for table in tables
        if table.exists()
    ]
    if processed:
        incoming = raw_spend.select(*DOWNLOAD_KEY, lit(False).alias("handled"))
        keys = (
            reduce(DataFrame.union, processed, incoming)
            .groupBy(*DOWNLOAD_KEY)
            .agg(F.max("handled").alias("handled"))
        )
        raw_spend = filter_by_keys(
            raw_spend, materialize(keys.filter(~col("handled")).select(*DOWNLOAD_KEY))
        )
    return deduplicate_by_key(raw_spend, DOWNLOAD_KEY)


def append_spend(
    warehouse: Warehouse, raw_spend: DataFrame, selector: Selector = newer_downloads
) -> DataFrame:
    """Append the line items of the downloads chosen by `selector` to the silver spend table, and return the table.

    Documents without line items would be silently dropped, so each is recorded once in a rejects table. Rejects
    are written first, so that if the job fails between the two appends, a rerun selects the line items again.
    """
    table = warehouse.table(layout.SPEND_FLAT)
    is_rejected = col("reason").isNotNull()
    parsed = (
        with_lines(
            selector(warehouse, raw_spend.select("raw_json", *_SPEND_LINEAGE_COLUMNS))
        )
        .withColumn("reason", document_error_reason())
        .withColumn("raw_json", when(is_rejected, col("raw_json")))
    )
    with cached(parsed):
        rejects = deduplicate_by_key(
            parsed.filter(is_rejected).drop("lines"), DOWNLOAD_KEY
        )
        warehouse.table(layout.SPEND_REJECTS).append_missing(rejects, DOWNLOAD_KEY)
        table.append(_explode_lines(parsed))
    return table.read()
