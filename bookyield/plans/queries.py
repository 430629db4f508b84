"""Table-building jobs. Each runs on a folder of input tables or a warehouse and returns its result.

These are dry runs: they write to a new scratch warehouse in the shared folder. To modify a real warehouse,
pass it to the underlying functions, as the `refresh` and `rebuild` commands do.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from bookyield.functions.times import format_utc_timestamp
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.plans import (
    adhoc,
    bronze,
    compaction,
    conversions,
    current_state,
    expiry,
    gold,
    refresh,
    silver,
)
from bookyield.session import new_scratch_path
from bookyield.sinks import layout
from bookyield.sinks.csv_files import export_csv, read_export
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources import landing, manifests
from bookyield.sources.inputs import Inputs
from bookyield.streaming.ingest import to_bronze_rows

# Load dates that split a replay of the spend history into incremental silver loads.
LOAD_CUTOFFS = (date(2025, 2, 28), date(2025, 3, 31))

# PII is erased for people whose last activity was before this date.
PII_RETENTION_CUTOFF = date(2025, 3, 1)

RETRY_DELAY = timedelta(hours=1)

BOOKINGS_PREVIEW_SQL = """
    SELECT source_file, webhook_received_at, invitee_email, marketing_campaign, event_start_time
    FROM webhook_flat
    ORDER BY source_file DESC
    LIMIT 1000
"""

CONTACT_COLUMNS = (
    "source_file",
    "invitee_full_name",
    "invitee_email",
    "phone_number",
    "marketing_campaign",
    "file_size_bytes",
)


def _webhook_flat(inputs: Inputs, columns: Sequence[str]) -> DataFrame:
    return silver.flatten_webhooks(inputs.webhooks(), inputs["channel_map"], columns)


def _fetches(inputs: Inputs) -> DataFrame:
    return manifests.build_fetch_results(
        inputs["spend_manifests"], inputs["spend_files"]
    )


def _replay_spend(
    inputs: Inputs, cutoffs: Sequence[date], selector: silver.Selector
) -> DataFrame:
    """Incrementally load silver spend from bronze as of each cutoff, then from the full bronze table."""
    warehouse = Warehouse.scratch(inputs.spark)
    raw_spend = inputs["raw_campaign_data"]
    for cutoff in cutoffs:
        silver.append_spend(
            warehouse, raw_spend.filter(col("load_date") <= cutoff), selector
        )
    return silver.append_spend(warehouse, raw_spend, selector)


def landing_folder_listing(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """List the webhook files pending ingestion, with their sizes."""
    return landing.file_sizes(Inputs.of(spark, data)["webhook_files"])


def manifest_entries(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """List the files that each pending ingest run will try to fetch."""
    entries = manifests.entries(Inputs.of(spark, data)["spend_manifests"])
    return entries.filter(col("name").isNotNull()).drop("account_id", "run_at")


def bronze_spend_ingest(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Execute all pending ingest runs and return the downloads they append to bronze."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_spend(warehouse, inputs["spend_manifests"], inputs["spend_files"])
    return (
        warehouse.table(layout.RAW_SPEND)
        .read()
        .drop("load_date", "account_id", "run_id")
    )


def spend_run_report(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Report the number of manifest files loaded and the final status of each ingest run."""
    return bronze.build_run_report(_fetches(Inputs.of(spark, data)))


def spend_failed_downloads(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """List the manifest entries that fail to load, with the reason, so that they can be retried."""
    failed = bronze.failed_downloads(_fetches(Inputs.of(spark, data)))
    return failed.select("run_id", "position", "file_url", "reason")


def spend_download_retry(
    spark: SparkSession, data: str | Inputs, delay: timedelta = RETRY_DELAY
) -> DataFrame:
    """Execute all pending ingest runs, retry the failed downloads, and return those that succeed on retry."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_spend(warehouse, inputs["spend_manifests"], inputs["spend_files"])
    last_run_micros = (
        compute_aggregates(
            inputs["spend_manifests"], micros=F.max(unix_micros("run_at"))
        )["micros"]
        or 0
    )
    retried_at = (
        datetime.fromtimestamp(0, timezone.utc)
        + timedelta(microseconds=last_run_micros)
        + delay
    )
    bronze.retry_spend(warehouse, lambda _: inputs["spend_files_later"], retried_at)
    is_retry = col("download_timestamp") == format_utc_timestamp(lit(retried_at))
    return (
        warehouse.table(layout.RAW_SPEND)
        .read()
        .filter(is_retry)
        .drop("load_date", "account_id")
    )


def bronze_spend_audit(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return totals for the bronze spend table as a post-load check. Raises if the table does not exist."""
    return bronze.compute_spend_totals(Inputs.of(spark, data)["raw_campaign_data"])


def spend_file_sample(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return the five latest bronze spend files as a post-load check."""
    return bronze.get_latest_spend_files(Inputs.of(spark, data)["raw_campaign_data"])


def bronze_webhook_compaction(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compact the bronze webhooks by month of arrival and summarize the rewritten table."""
    compacted = compaction.compact_webhooks(
        Warehouse.scratch(spark), Inputs.of(spark, data)["raw_webhooks"]
    )
    return compaction.monthly_volume(compacted)


def personal_data_expiry(
    spark: SparkSession, data: str | Inputs, keep_from: date = PII_RETENTION_CUTOFF
) -> DataFrame:
    """Erase expired PII from a scratch copy of bronze and return a per-file audit of the result."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(layout.RAW_WEBHOOKS)
    table.append(Inputs.of(spark, data)["raw_webhooks"])
    actions = expiry.expire_personal_data(warehouse, keep_from)
    return expiry.audit_expiry(table.read(), actions)


def silver_webhook_flat(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Rebuild the flat table of bookings made on tracked pages."""
    inputs = Inputs.of(spark, data)
    return silver.rebuild_webhooks(
        Warehouse.scratch(spark), inputs.webhooks(), inputs["channel_map"]
    )


def silver_spend_flat(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Load all spend documents into the flat table of spend line items."""
    raw_spend = Inputs.of(spark, data)["raw_campaign_data"]
    return silver.append_spend(
        Warehouse.scratch(spark), raw_spend, silver.all_downloads
    )


def silver_spend_incremental(
    spark: SparkSession, data: str | Inputs, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Replay the spend history, each run appending the downloads newer than silver's high-water mark."""
    return _replay_spend(Inputs.of(spark, data), cutoffs, silver.newer_downloads)


def silver_spend_catch_up(
    spark: SparkSession, data: str | Inputs, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Replay the spend history, each run appending all downloads missing from silver, including late arrivals."""
    return _replay_spend(Inputs.of(spark, data), cutoffs, silver.missing_downloads)


def spend_current_upsert(
    spark: SparkSession, data: str | Inputs, cutoff: date = LOAD_CUTOFFS[-1]
) -> DataFrame:
    """Upsert the downloads loaded up to `cutoff`, then the rest, into the current spend table."""
    warehouse = Warehouse.scratch(spark)
    raw_spend = Inputs.of(spark, data)["raw_campaign_data"]
    current_state.merge_current_spend(
        warehouse, raw_spend.filter(col("load_date") <= cutoff)
    )
    current_state.merge_current_spend(
        warehouse, raw_spend.filter(col("load_date") > cutoff)
    )
    return warehouse.keyed_table(layout.CURRENT_SPEND).read()


def booking_state_merge(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Build each booking's current state from bronze, then merge in the newly landed webhooks."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    existing = inputs["raw_webhooks"]
    incoming = to_bronze_rows(inputs["webhook_files"])
    for batch in (existing, incoming):
        current_state.merge_booking_state(warehouse, batch, inputs["channel_map"])
    return current_state.read_booking_states(warehouse, existing.unionByName(incoming))


def gold_daily_calls_by_source(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Rebuild the table of booked calls by meeting date and channel."""
    webhook_flat = _webhook_flat(Inputs.of(spark, data), gold.UNDATED_COLUMNS)
    return gold.rebuild_daily_calls(Warehouse.scratch(spark), webhook_flat)


def gold_daily_calls_incremental(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Build daily calls from bronze, then merge the newly landed webhooks as an incremental batch."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    incoming = silver.flatten_webhooks(
        to_bronze_rows(inputs["webhook_files"]),
        inputs["channel_map"],
        gold.CALL_COLUMNS,
    )
    gold.add_daily_calls(warehouse, _webhook_flat(inputs, gold.CALL_COLUMNS), batch=0)
    return gold.add_daily_calls(warehouse, incoming, batch=1)


def gold_cost_per_booking_by_channel(
    spark: SparkSession, data: str | Inputs
) -> DataFrame:
    """Rebuild the table of all-time bookings, spend and cost per booking for each channel."""
    inputs = Inputs.of(spark, data)
    webhook_flat = _webhook_flat(inputs, ["marketing_campaign"])
    spend_flat = silver.flatten_spend(inputs.downloads())
    return gold.rebuild_cost_per_booking(
        Warehouse.scratch(spark), webhook_flat, spend_flat
    )


def cost_per_active_booking(
    spark: SparkSession, data: str | Inputs, status: str = "active"
) -> DataFrame:
    """Compute cost per booking, counting only the bookings created with the given invitee status."""
    inputs = Inputs.of(spark, data)
    webhook_flat = _webhook_flat(inputs, ["marketing_campaign", "invitee_status"])
    return gold.cost_per_booking(
        webhook_flat, silver.flatten_spend(inputs.downloads()), status
    )


def landing_to_gold_refresh(
    spark: SparkSession, data: str | Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import the bronze history, ingest all pending files, rebuild gold and return the cost table."""
    inputs = Inputs.of(spark, data)
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh.bootstrap_from_history(
        warehouse, inputs["raw_webhooks"], inputs["raw_campaign_data"]
    )
    return refresh.refresh(
        warehouse,
        inputs.stream("webhook_files"),
        inputs["spend_manifests"],
        inputs["spend_files"],
        inputs["channel_map"],
    ).cost_per_booking


def adhoc_sql_query(
    spark: SparkSession, data: str | Inputs, statement: str = BOOKINGS_PREVIEW_SQL
) -> DataFrame:
    """Run a SQL statement against the bronze, silver and gold tables; by default, preview the latest bookings."""
    inputs = Inputs.of(spark, data)
    tables = adhoc.build_derived_tables(
        inputs["raw_webhooks"], inputs["raw_campaign_data"], inputs["channel_map"]
    )
    return adhoc.run_statement(spark, statement, tables)


def table_profile(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return row and column counts for the two silver and two gold tables."""
    inputs = Inputs.of(spark, data)
    return adhoc.profile_derived_tables(
        inputs["raw_webhooks"], inputs["raw_campaign_data"], inputs["channel_map"]
    )


def result_csv_export(
    spark: SparkSession, data: str | Inputs, folder: str | None = None
) -> DataFrame:
    """Export the contact list of all bookings as CSV, then read the export back and return it."""
    contacts = _webhook_flat(Inputs.of(spark, data), CONTACT_COLUMNS)
    folder = folder or new_scratch_path(spark, "contacts")
    export_csv(contacts, folder)
    return read_export(spark, folder, contacts.schema)


def ad_conversion_feed(
    spark: SparkSession, data: str | Inputs, folder: str | None = None
) -> DataFrame:
    """Export the active conversions in bronze to their ad channels, then the changes from newly landed webhooks."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.scratch(spark)
    batches = [inputs["raw_webhooks"], to_bronze_rows(inputs["webhook_files"])]
    folder = folder or new_scratch_path(spark, "conversions")
    history = materialize(
        conversions.get_active_conversions(
            batches, inputs["channel_map"], as_history=True
        )
    )
    for batch_id in (1, 2):
        active_conversions = conversions.get_active_conversions_as_of(history, batch_id)
        conversions.export_changes(warehouse, active_conversions, folder, batch_id)
    return warehouse.table(layout.EXPORTED_CONVERSIONS).read()
