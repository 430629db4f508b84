"""Data quality queries. Each runs against a directory of input tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookyield.quality import feeds, salvage, schemas, spend, timeliness, webhooks
from bookyield.sources.inputs import Inputs


def webhook_quarantine(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Quarantine invalid webhook files and return them with their failure reasons."""
    inputs = Inputs.of(spark, data)
    return webhooks.quarantine_webhooks(inputs.output(), inputs["raw_webhooks"]).drop(
        "raw_json"
    )


def webhook_salvage(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Recover fields from truncated or array-wrapped webhook files and flag those with an intact copy."""
    inputs = Inputs.of(spark, data)
    return salvage.salvage_webhooks(
        inputs.output(), inputs["raw_webhooks"], inputs["channel_map"]
    )


def webhook_field_completeness(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report how often each channel's bookings are missing contact details or tracking tags."""
    inputs = Inputs.of(spark, data)
    return webhooks.compute_field_completeness(inputs.webhooks(), inputs["channel_map"])


def webhook_redeliveries(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find duplicate events in bronze."""
    return webhooks.find_redeliveries(Inputs.of(spark, data).webhooks())


def webhook_missing_events(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find creations and cancellations that other events imply but that never arrived and need to be replayed."""
    return webhooks.find_missing_events(Inputs.of(spark, data).webhooks())


def webhook_delivery_lag(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute the median, p99 and maximum webhook delivery lag per day."""
    return webhooks.compute_delivery_lag(Inputs.of(spark, data).webhooks())


def unmapped_event_types(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find booking pages with no channel mapping, whose bookings are dropped from silver."""
    inputs = Inputs.of(spark, data)
    return webhooks.find_unmapped_pages(inputs.webhooks(), inputs["channel_map"])


def booking_reconciliation(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Reconcile bronze and gold row counts per account, with dropped rows broken down by reason."""
    inputs = Inputs.of(spark, data)
    return webhooks.reconcile_webhooks(inputs.webhooks(), inputs["channel_map"])


def webhook_schema_inference(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Infer field paths and types from the pending webhook files in a single batch read."""
    return schemas.infer_schema(Inputs.of(spark, data)["webhook_files"])


def webhook_schema_drift(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report when each webhook field was added, was removed or changed JSON type."""
    return schemas.detect_schema_drift(Inputs.of(spark, data)["raw_webhooks"])


def spend_quarantine(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Quarantine invalid spend documents and lines and return them with their failure reasons."""
    inputs = Inputs.of(spark, data)
    return spend.quarantine_spend(inputs.output(), inputs["raw_campaign_data"]).drop(
        "raw_text"
    )


def spend_revisions(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find spend amounts that a feed revised after first publishing them."""
    return spend.find_revisions(Inputs.of(spark, data).downloads())


def spend_calendar_gaps(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find date ranges with no valid spend data for each account and channel."""
    return spend.find_calendar_gaps(Inputs.of(spark, data).downloads())


def spend_reconciliation(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report how re-downloads, revisions and duplicate amounts affect each channel's monthly spend."""
    return spend.reconcile_spend(Inputs.of(spark, data).downloads())


def unmatched_spend_channels(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find spend that cannot be joined to bookings because its channel is misspelled or unmapped."""
    inputs = Inputs.of(spark, data)
    return spend.find_unmatched_channels(inputs.current_spend(), inputs["channel_map"])


def spend_changed_files(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find new or modified spend files in the feed that need to be downloaded."""
    inputs = Inputs.of(spark, data)
    return feeds.find_changed_files(inputs["spend_files"], inputs["raw_campaign_data"])


def manifest_changes(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Diff each manifest against the previous one."""
    return feeds.manifest_changes(Inputs.of(spark, data)["spend_manifests"])


def source_freshness(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report days since each account's last webhook and spend data, flagging gaps longer than any previous one."""
    inputs = Inputs.of(spark, data)
    return timeliness.check_freshness(inputs.webhooks(), inputs.downloads())


def booking_nowcast(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Estimate final daily booking counts per channel, accounting for late-arriving webhooks."""
    return timeliness.nowcast_bookings(
        Inputs.of(spark, data).dated_bookings("s3_last_modified")
    )


def monthly_cost_restatement(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report how late webhooks and spend revisions changed each channel's monthly cost after month-end close."""
    inputs = Inputs.of(spark, data)
    return timeliness.compute_cost_restatement(
        inputs.dated_bookings("s3_last_modified"), inputs.downloads()
    )
