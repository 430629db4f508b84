"""Export booking conversions to ad channels so that their bidding can optimize on actual outcomes.

Channels match users by hashed email or phone. Emails, phone numbers and names are never exported in plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from bookyield.operators.keys import group_by_hashed_keys
from bookyield.sinks import layout
from bookyield.sinks.csv_files import export_csv
from bookyield.sinks.folders import Folder
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.bookings import dated_bookings

ADD, RETRACT = "add", "retract"

_DETAIL_COLUMNS = (
    "account_id",
    "marketing_channel",
    "booked_at",
    "email_sha256",
    "phone_sha256",
)


def get_active_conversions(
    batches: Sequence[DataFrame], channel_map: DataFrame, as_history: bool = False
) -> DataFrame:
    """Return the bookings that have a timestamp and an email or phone, and have not been canceled.

    `batches` are bronze DataFrames in arrival order. Booking details from earlier batches take precedence.
    With `as_history`, return every conversion that was active after any batch; use `get_active_conversions_as_of`
    to get a point-in-time snapshot. This lets several exports share one pass over the webhooks.
    """
    indexed_batches = (
        batch_df.withColumn(
            "source_file", format_string("%09d%s", lit(index), "source_file")
        ).withColumn("arrival", lit(index))
        for index, batch_df in enumerate(batches)
    )
    webhooks = reduce(DataFrame.unionByName, indexed_batches)
    bookings = dated_bookings(
        webhooks, channel_map, "account_id", "person", "phone", "arrival", "canceled_in"
    )
    hashes = {"email_sha256": sha2("person", 256), "phone_sha256": sha2("phone", 256)}
    was_ever_active = isnull("canceled_in") | (col("canceled_in") > col("arrival"))
    history = (
        bookings.filter(was_ever_active & coalesce("person", "phone").isNotNull())
        .withColumns({"booked_at": col("created_at"), **hashes})
        .select("invitee_uri", *_DETAIL_COLUMNS, "arrival", "canceled_in")
    )
    return (
        history if as_history else get_active_conversions_as_of(history, len(batches))
    )


def get_active_conversions_as_of(history: DataFrame, arrived: int) -> DataFrame:
    """Return the conversions in `history` that are active after the first `arrived` batches."""
    not_canceled = isnull("canceled_in") | (col("canceled_in") >= arrived)
    return history.filter((col("arrival") < arrived) & not_canceled).select(
        "invitee_uri", *_DETAIL_COLUMNS
    )


def _changes(active: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the additions and retractions needed to sync the `exported` log with the `active` conversions."""
    details = struct(*_DETAIL_COLUMNS)
    batch = col("batch")
    compared = group_by_hashed_keys(
        active.unionByName(exported, allowMissingColumns=True), "invitee_uri"
    ).agg(
        F.max(when(batch.isNull(), details)).alias("now"),
        max_by(when(col("action") == ADD, details), batch).alias("told"),
    )
    action = when(isnull("told"), ADD).otherwise(RETRACT)
    changed = compared.filter(isnull("now") != isnull("told")).withColumn(
        "details", coalesce("now", "told")
    )
    return changed.select("invitee_uri", action.alias("action"), "details.*")


def export_changes(
    warehouse: Warehouse, active: DataFrame, folder: str, batch: int | None = None
) -> DataFrame:
    """Export and return the changes since the last export. `batch` defaults to the next batch number.

    Each batch is logged in the warehouse first, then published atomically as `<folder>/batch-<n>`, with one subfolder
    of CSV files per channel. Logged batches whose files are missing are backfilled; a run without changes
    writes nothing else.
    """
    table = warehouse.table(layout.EXPORTED_CONVERSIONS)
    last_batch = max(table.batches(), default=0)
    batch = last_batch + 1 if batch is None else batch
    if batch > last_batch:
        changes = (
            _changes(active, table.read())
            if last_batch
            else active.withColumn("action", lit(ADD))
        )
        rows = changes.select(
            lit(batch).alias("batch"), "invitee_uri", "action", *_DETAIL_COLUMNS
        )
        table.create(rows.schema)
        table.append(rows, batch)

    exported = table.read()
    target = Folder.at(warehouse.spark, folder)
    published_names = target.names()
    for batch_id in table.batches():
        if (name := f"batch-{batch_id:06d}") not in published_names:
            with target.staging() as staged:
                export_csv(
                    exported.filter(col("batch") == batch_id),
                    staged.path,
                    split_by=["marketing_channel"],
                )
                staged.publish_as(target / name)
    return exported.filter(col("batch") == batch)
