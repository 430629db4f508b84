"""Bronze layer: raw, unmodified documents. Ingests spend files and audits the load."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from bookyield.functions.times import utc_date, format_utc_timestamp
from bookyield.operators.keys import group_by_hashed_keys, filter_by_keys
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources import manifests
from bookyield.sources.spend import DOWNLOAD_KEY

# Callback that receives a user-facing status message, such as `print`.
LogFn = Callable[[str], object]

_BYTES_PER_MB = 1024 * 1024

# Load summary warnings for runs that loaded no files, keyed by outcome.
_WARNINGS = {
    "no_files": "its manifest lists no file",
    "all_failed": "every download failed",
}

log = logging.getLogger(__name__)


def downloads(fetch_results: DataFrame) -> DataFrame:
    """Convert successful fetches from `manifests.build_fetch_results` to bronze rows with their run's timestamp."""
    return fetch_results.filter(manifests.is_loaded()).select(
        col("content").alias("raw_json"),
        col("name").alias("source_file"),
        "file_url",
        # Counts characters despite the column name, for consistency with existing rows.
        length("content").cast("bigint").alias("file_size_bytes"),
        format_utc_timestamp(col("run_at")).alias("download_timestamp"),
        "is_fallback_generated",
        utc_date(col("run_at")).alias("load_date"),
        "account_id",
        "run_id",
    )


def failed_downloads(fetch_results: DataFrame) -> DataFrame:
    """Return the failed fetches from `manifests.build_fetch_results`, with the failure reason."""
    return (
        fetch_results.filter(~manifests.is_loaded())
        .drop("content")
        .withColumnRenamed("result", "reason")
    )


def build_run_report(fetch_results: DataFrame) -> DataFrame:
    """Summarize the file counts and outcome of each run in the output of `manifests.build_fetch_results`."""
    listed_files = col("listed_files")
    loaded_files = col("loaded_files")
    outcome = (
        when(listed_files == 0, "no_files")
        .when(loaded_files == 0, "all_failed")
        .when(loaded_files < listed_files, "partial")
        .otherwise("complete")
    )
    return (
        fetch_results.groupBy(
            "run_id", col("is_fallback_generated").alias("used_fallback")
        )
        .agg(
            count("position").alias("listed_files"),
            count_if(manifests.is_loaded()).alias("loaded_files"),
        )
        .withColumns(
            {
                "success_ratio": try_divide(loaded_files, listed_files),
                "outcome": outcome,
            }
        )
    )


def log_load_summary(report: DataFrame, raw_spend: DataFrame, log_fn: LogFn) -> None:
    """Log each run's result from `build_run_report`, then the totals and latest rows of the bronze spend table."""
    for run in report.orderBy("run_id").toLocalIterator():
        warning = f"; {_WARNINGS[run.outcome]}" if run.outcome in _WARNINGS else ""
        log_fn(
            f"Run {run.run_id}: loaded {run.loaded_files} of {run.listed_files} files{warning}"
        )
    log_fn(f"Totals: {compute_spend_totals(raw_spend).first().asDict()}")
    for row in get_latest_spend_files(raw_spend).collect():
        log_fn(f"Sample: {row.asDict()}")


def ingest_spend(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    log_fn: LogFn | None = None,
) -> Row:
    """Ingest the runs that have no rows in bronze yet and return the resulting `audit_spend` row.

    Failed entries are skipped and recorded in a separate table for `retry_spend`. They are written first, so a job
    interrupted between the two appends still sees the runs as pending. `log_fn` receives the `log_load_summary` output.
    """
    pending_runs = warehouse.table(layout.RAW_SPEND).without_stored(runs, ["run_id"])
    fetch_results = materialize(manifests.build_fetch_results(pending_runs, responses))
    warehouse.table(layout.FAILED_DOWNLOADS).append_missing(
        failed_downloads(fetch_results), ["run_id", "position"]
    )
    audit = _append_and_audit(warehouse, fetch_results)
    if log_fn:
        log_load_summary(
            build_run_report(fetch_results),
            warehouse.table(layout.RAW_SPEND).read(),
            log_fn,
        )
    return audit


def get_unresolved_failures(warehouse: Warehouse) -> DataFrame:
    """Return the latest failure of each file that has not been downloaded since, excluding entries with a null name."""
    failures = (
        warehouse.table(layout.FAILED_DOWNLOADS).read().filter(col("name").isNotNull())
    )
    entry = struct(
        "run_at",
        "run_id",
        "position",
        "account_id",
        "name",
        "is_fallback_generated",
        "reason",
    )
    latest_failures = materialize(
        group_by_hashed_keys(failures, "file_url")
        .agg(F.max(entry).alias("last"))
        .select("file_url", "last.*")
    )
    latest_downloads = (
        filter_by_keys(
            warehouse.table(layout.RAW_SPEND).read().select(*DOWNLOAD_KEY),
            latest_failures.select("file_url"),
        )
        .groupBy("file_url")
        .agg(F.max("download_timestamp").alias("loaded_at"))
    )
    is_unresolved = col("loaded_at").isNull() | (
        col("loaded_at") < format_utc_timestamp(col("run_at"))
    )
    return (
        latest_failures.join(latest_downloads, "file_url", "left")
        .filter(is_unresolved)
        .drop("loaded_at")
    )


def retry_spend(
    warehouse: Warehouse,
    fetch_fn: Callable[[DataFrame], DataFrame],
    retried_at: datetime,
) -> Row:
    """Retry unresolved failures, append each recovered file once, and return the `audit_spend` row.

    `fetch_fn` maps entries to responses with the `spend_files` schema. Downloads use the retry timestamp,
    because the original run's timestamp may already be behind silver's high-water mark.
    """
    entries = get_unresolved_failures(warehouse).withColumn(
        "run_at", greatest("run_at", lit(retried_at))
    )
    return _append_and_audit(
        warehouse,
        entries.join(manifests.classify_responses(fetch_fn(entries)), "file_url"),
    )


def _append_and_audit(warehouse: Warehouse, fetch_results: DataFrame) -> Row:
    table = warehouse.table(layout.RAW_SPEND)
    table.append(downloads(fetch_results))
    audit = audit_spend(warehouse).first()
    log.info("%s now holds %s", table.name, audit.asDict())
    return audit


def compute_spend_totals(raw_spend: DataFrame) -> DataFrame:
    """Return one row with the download count, total size and number of files with fallback-generated names."""
    total_size = F.sum("file_size_bytes")
    return raw_spend.agg(
        count("*").alias("total_files"),
        total_size.alias("total_size_bytes"),
        (total_size / _BYTES_PER_MB).alias("total_size_mb"),
        F.sum(col("is_fallback_generated").cast("bigint")).alias("fallback_files"),
    )


def audit_spend(warehouse: Warehouse) -> DataFrame:
    """Run `compute_spend_totals` on the bronze spend table; raise `MissingTableError` if it does not exist."""
    return compute_spend_totals(warehouse.table(layout.RAW_SPEND).read())


def get_latest_spend_files(raw_spend: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest downloads with their recorded size and actual JSON length.

    The cutoff timestamp is computed first, so the scan that reads `raw_json` can skip all older files.
    """
    latest_timestamps = (
        raw_spend.select("download_timestamp")
        .orderBy(desc("download_timestamp"))
        .limit(limit)
    )
    cutoff = compute_aggregates(latest_timestamps, since=F.min("download_timestamp"))[
        "since"
    ]
    return (
        raw_spend.filter(col("download_timestamp") >= lit(cutoff))
        .orderBy(desc("download_timestamp"), "file_url")
        .limit(limit)
        .select(
            "source_file",
            "file_size_bytes",
            length("raw_json").alias("json_length"),
            "is_fallback_generated",
        )
    )


def import_history(
    warehouse: Warehouse, raw_webhooks: DataFrame, raw_spend: DataFrame
) -> None:
    """Bootstrap the bronze tables from rows ingested elsewhere, skipping tables that already exist."""
    history = {
        layout.RAW_WEBHOOKS: raw_webhooks,
        layout.RAW_SPEND: raw_spend.withColumn("run_id", lit(None).cast("bigint")),
    }
    for spec, df in history.items():
        table = warehouse.table(spec)
        if table.exists():
            log.info("%s exists, so no history is imported into it", table.name)
        else:
            table.append(df)
