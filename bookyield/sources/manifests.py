"""Spend feed manifests: the files each ingest run fetches and the result of each fetch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    format_string,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from bookyield.functions.parsing import pushdown_barrier, parse_object
from bookyield.functions.times import utc_date

# Feed files are named by date; a run without a manifest falls back to the days before its run date.
MANIFEST_NAME = "file_index.json"
SPEND_FILE_NAME = "spend_data_%s.json"
FALLBACK_DAYS = 7

FIRST_ERROR_STATUS = 400

_MANIFEST_SCHEMA = (
    "struct<files:array<struct<name:string,url:string,last_modified:string>>>"
)


def create_runs(feeds: DataFrame, run_at: datetime) -> DataFrame:
    """Add a `run_id` and `run_at` to each feed (account_id, base_url). The same feed and clock give the same run."""
    run_timestamp = lit(run_at)
    return feeds.withColumns(
        {
            "run_id": xxhash64("account_id", "base_url", run_timestamp),
            "run_at": run_timestamp,
        }
    )


def with_manifest(runs: DataFrame) -> DataFrame:
    """Add `manifest`, a struct with the `files` array; null if the request failed or returned no JSON object."""
    is_success = col("http_status") < FIRST_ERROR_STATUS
    manifest = when(is_success, parse_object(col("manifest_json"), _MANIFEST_SCHEMA))
    return runs.withColumn("manifest", pushdown_barrier(manifest)).drop(
        "http_status", "manifest_json"
    )


def _build_fallback_entries(run_at: Column, days: int) -> Column:
    """Build manifest entries for the `days` days before the run, newest first."""

    def build_entry(days_back: Column) -> Column:
        file_date = date_sub(utc_date(run_at), days_back).cast("string")
        null_string = lit(None).cast("string")
        name = format_string(SPEND_FILE_NAME, file_date)
        return struct(
            name.alias("name"),
            null_string.alias("url"),
            null_string.alias("last_modified"),
        )

    return transform(lit(list(range(1, days + 1))).cast("array<int>"), build_entry)


def entries(runs: DataFrame, fallback_days: int = FALLBACK_DAYS) -> DataFrame:
    """Return one row per run and manifest entry with its 1-based `position`, including unnamed and duplicate entries.

    A run with no entries keeps one row with a null position, so that reports can account for it.
    """
    is_fallback = col("manifest").isNull()
    files = when(
        is_fallback, _build_fallback_entries(col("run_at"), fallback_days)
    ).otherwise(col("manifest.files"))
    return (
        with_manifest(runs)
        .withColumn("is_fallback_generated", is_fallback)
        .select("*", posexplode_outer(files).alias("index", "entry"))
        .select(
            "run_id",
            "account_id",
            "run_at",
            (col("index") + 1).alias("position"),
            "entry.name",
            coalesce("entry.url", concat("base_url", "entry.name")).alias("file_url"),
            "entry.last_modified",
            "is_fallback_generated",
        )
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's URL, `content` and `result`: loaded, http_error or no_response."""
    result = (
        when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(col("http_status").isNull() | col("content").isNull(), "no_response")
        .otherwise("loaded")
    )
    return responses.select("file_url", "content", result.alias("result"))


def build_fetch_results(
    runs: DataFrame, responses: DataFrame, fallback_days: int = FALLBACK_DAYS
) -> DataFrame:
    """Left join `entries` to `classify_responses`, adding the result values no_name and not_found.

    The result is null for a run with no entries.
    """
    result = (
        when(col("position").isNull(), None)
        .when(col("name").isNull(), "no_name")
        .otherwise(coalesce("result", lit("not_found")))
    )
    return (
        entries(runs, fallback_days)
        .join(classify_responses(responses), "file_url", "left")
        .withColumn("result", result)
    )


def is_loaded() -> Column:
    """Return whether a row of `build_fetch_results` or `classify_responses` is a successfully loaded file."""
    return col("result") == "loaded"
