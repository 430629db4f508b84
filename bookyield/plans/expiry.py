"""PII retention: erase the contact details and form answers of people with no activity since the cutoff.

Gold reads none of these fields and no rows are dropped, so metrics are unaffected.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    exists,
    isnotnull,
    lit,
    map_filter,
    parse_json,
    regexp_replace,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    when,
)

from bookyield.functions.parsing import JSON_NUMBER_PATTERN, JSON_STRING_PATTERN
from bookyield.functions.times import instant, utc_date
from bookyield.operators.json_paths import allow_duplicate_json_keys
from bookyield.operators.keys import count_differences, skew_safe_join
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.folders import Folder
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.webhooks import with_fields

# Payload keys that contain PII.
PII_KEYS = ("email", "first_name", "last_name", "name", "questions_and_answers")

log = logging.getLogger(__name__)


class ExpiryError(RuntimeError):
    """Raised when rewriting bronze would corrupt it or its downstream tables."""


def _remove_pii_keys(text: Column) -> Column:
    """Remove `PII_KEYS` from the payload of a well-formed JSON document.

    Numbers are temporarily encoded as sentinel-prefixed strings, because a variant would round high-precision values.
    """

    def redact_payload(key: Column, value: Column) -> Column:
        non_pii_fields = map_filter(
            value.try_cast("map<string,variant>"), lambda name, _: ~name.isin(*PII_KEYS)
        )
        return coalesce(
            when(key == "payload", to_variant_object(non_pii_fields)), value
        )

    sentinel = uuid.uuid4().hex
    encoded = regexp_replace(
        text,
        rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN})*+)({JSON_NUMBER_PATTERN})',
        f'$1"{sentinel}$2"',
    )
    fields = transform_values(
        parse_json(encoded).cast("map<string,variant>"), redact_payload
    )
    return regexp_replace(to_json(fields), f'"{sentinel}([^"]+)"', "$1")


def _summarize_files(webhooks: DataFrame, keep_from: date) -> DataFrame:
    """Summarize each source file as `person`, `copies`, `well_formed` and `recent`, materialized for reuse.

    Input that is already summarized is returned unchanged.
    """
    if "recent" in webhooks.columns:
        return webhooks

    def is_recent(*timestamps: Column) -> Column:
        return exists(
            array(*timestamps), lambda ts: utc_date(ts) >= keep_from
        ).eqNullSafe(True)

    well_formed = col("well_formed")
    recent = when(well_formed, is_recent(col("created_at"), col("start_at"))).otherwise(
        is_recent(instant(col("s3_last_modified")))
    )
    parsed = with_fields(webhooks, "person", "created_at", "start_at")
    # Use a struct as the join key, so that documents with a null account still match by email.
    person_key = when(isnotnull("person"), struct("account_id", "person")).alias(
        "person"
    )
    by_file = parsed.groupBy(
        "source_file", person_key, well_formed, recent.alias("recent")
    )
    return materialize(by_file.agg(count("*").alias("copies")))


def decide(raw_webhooks: DataFrame, keep_from: date) -> DataFrame:
    """Return the retention `action` for each source file: kept, erased or blanked.

    A document is kept if it, or any document with the same account and email, has a creation or meeting date on or
    after `keep_from`. Malformed JSON may contain anyone's PII, so it is blanked unless it arrived on or after that date.
    """
    files = _summarize_files(raw_webhooks, keep_from)
    well_formed = col("well_formed")
    active_people = (
        files.filter("recent").select("person", lit(True).alias("active")).distinct()
    )
    action = (
        when(col("recent") | col("active"), "kept")
        .when(well_formed, "erased")
        .otherwise("blanked")
    )
    return skew_safe_join(files, active_people, ["person"], "left").select(
        "source_file", action.alias("action")
    )


def expire_personal_data(warehouse: Warehouse, keep_from: date) -> DataFrame:
    """Apply the actions from `decide` to the bronze webhooks and return the actions. Stop ingestion while this runs.

    The job is idempotent, and publishes the new version only if every file's row count is unchanged.
    Superseded versions are deleted if this run wrote them; the others are logged for a retention job to clean up.
    Downstream tables retain PII until they are rebuilt. A live table would treat the rewritten rows as new,
    so the job raises `ExpiryError` if the warehouse has any.
    """
    other_tables = (
        warehouse.table(spec)
        for spec in layout.ALL_TABLES
        if spec != layout.RAW_WEBHOOKS
    )
    if live_names := [
        other.name
        for other in other_tables
        if Folder.at(warehouse.spark, other.checkpoint).exists()
    ]:
        raise ExpiryError(
            f"Remove the live tables {', '.join(live_names)} first, and follow bronze afresh afterwards."
        )
    table = warehouse.table(layout.RAW_WEBHOOKS)
    stored = table.read()
    files = _summarize_files(stored, keep_from)

    def validate_row_counts(written: DataFrame) -> None:
        if mismatches := count_differences(
            files.select("source_file", "copies"),
            written.select("source_file"),
            "copies",
        ):
            raise ExpiryError(
                f"{mismatches} source files would change their number of rows."
            )

    actions = materialize(decide(files, keep_from))
    action = col("action")
    raw_json = col("raw_json")
    redacted = (
        when(action == "erased", _remove_pii_keys(raw_json))
        .when(action == "blanked", "")
        .otherwise(raw_json)
    )
    with allow_duplicate_json_keys(warehouse.spark):
        rewritten = (
            skew_safe_join(stored, actions, ["source_file"])
            .withColumn("raw_json", redacted)
            .select(*stored.columns)
        )
        # Reuse the last ingested batch number, so that a replay of that batch is still detected.
        table.replace(
            rewritten, max(table.batches(), default=None), validate_row_counts
        )

    table.remove_own_superseded()
    if remaining := table.superseded_folders():
        log.warning(
            "The erased details remain in these earlier versions until they are cleared: %s",
            ", ".join(remaining),
        )
    return actions


def audit_expiry(raw_webhooks: DataFrame, actions: DataFrame) -> DataFrame:
    """Each source file's action beside what bronze holds of it: its number of rows, its text, and whom that names."""
    files = raw_webhooks.groupBy("source_file").agg(
        count("*").alias("stored_rows"), any_value("raw_json").alias("raw_json")
    )
    parsed = with_fields(
        files.join(actions, "source_file"), "invitee_uri", "invitee_email"
    )
    return parsed.select(
        "source_file",
        "action",
        "stored_rows",
        "raw_json",
        "invitee_uri",
        "invitee_email",
    )
