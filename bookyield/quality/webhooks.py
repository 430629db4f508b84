"""Quality checks for bronze webhooks: invalid documents, field completeness, redeliveries, missing events and lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from bookyield.functions.text import normalized
from bookyield.functions.times import (
    MICROS_PER_SECOND,
    instant,
    leading_date,
    micros_between,
    utc_date,
)
from bookyield.operators.keys import deduplicate_by_key, group_by_hashed_keys
from bookyield.operators.percentiles import exact_percentiles
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.webhooks import (
    CANCELED,
    CREATED,
    NO_SHOW,
    TRACKING_TAGS,
    UNTRACKED_CHANNEL,
    creations,
    documents,
    is_event,
    get_tracked_creations,
    with_channel,
    with_fields,
)

# Maps each label in the completeness report to its webhook field.
_CONTACT_FIELDS = {
    "email": "invitee_email",
    "name": "invitee_full_name",
    "timezone": "invitee_timezone",
    "phone_number": "phone_number",
    **{name: name for name in TRACKING_TAGS},
}


def find_invalid_webhooks(raw_webhooks: DataFrame) -> DataFrame:
    """Return one row per file that fails validation, with its raw JSON and the first failure reason."""
    parsed = with_fields(
        raw_webhooks,
        "webhook_event_type",
        "invitee_uri",
        "event_type_uri",
        "created_at",
        "start_at",
        "end_at",
    )
    reason = (
        when(~col("well_formed"), "malformed")
        .when(~is_event(CREATED, CANCELED, NO_SHOW).eqNullSafe(True), "unknown_event")
        .when(col("invitee_uri").isNull(), "no_invitee_uri")
        .when(col("event_type_uri").isNull(), "no_event_type")
        .when(col("created_at").isNull(), "bad_created_at")
        .when(col("start_at").isNull(), "bad_start_time")
        .when(~(col("end_at") > col("start_at")).eqNullSafe(True), "bad_end_time")
    )
    validation_results = parsed.select(
        "source_file", "account_id", reason.alias("reason"), "raw_json"
    )
    return deduplicate_by_key(
        validation_results.filter(col("reason").isNotNull()), ["source_file"]
    )


def quarantine_webhooks(warehouse: Warehouse, raw_webhooks: DataFrame) -> DataFrame:
    """Append invalid files that are not yet quarantined, and return the quarantine table."""
    table = warehouse.table(layout.WEBHOOK_QUARANTINE)
    table.append_missing(find_invalid_webhooks(raw_webhooks), ["source_file"])
    return table.read()


def compute_field_completeness(
    raw_webhooks: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Count stored bookings with a null or blank value, per channel and contact or tracking field."""
    field_stats = (
        struct(
            lit(label).alias("field"),
            count("*").alias("bookings"),
            count_if(col(name).isNull()).alias("null_values"),
            count_if(trim(name) == "").alias("blank_values"),
        )
        for label, name in _CONTACT_FIELDS.items()
    )
    filled_count = col("bookings") - col("null_values") - col("blank_values")
    return (
        get_tracked_creations(raw_webhooks, channel_map, *_CONTACT_FIELDS.values())
        .groupBy("marketing_channel")
        .agg(inline(array(*field_stats)))
        .withColumn("filled_share", filled_count / col("bookings"))
    )


def find_redeliveries(raw_webhooks: DataFrame) -> DataFrame:
    """Find events stored more than once, which inflate any count that is not deduplicated."""
    event_keys = ["webhook_event_type", "invitee_uri"]
    arrival = instant(col("s3_last_modified"))
    per_file = (
        documents(raw_webhooks, *event_keys)
        .dropna(subset=event_keys)
        .groupBy(*event_keys, "source_file")
        .agg(count("*").alias("copies"), F.min(arrival).alias("arrival"))
    )
    aggregations = {
        "stored_rows": F.sum("copies"),
        "files": count("*"),
        "first_file": F.min("source_file"),
        "first_arrival": F.min("arrival"),
        "last_arrival": F.max("arrival"),
    }
    return (
        group_by_hashed_keys(per_file, *event_keys)
        .agg(*(value.alias(name) for name, value in aggregations.items()))
        .filter(col("stored_rows") > 1)
        .select(*event_keys, *aggregations)
    )


def find_missing_events(raw_webhooks: DataFrame) -> DataFrame:
    """Find creation and cancellation events that other documents imply but that never arrived.

    A cancellation or no-show implies its booking's creation. A reschedule implies the creation of both
    bookings and the cancellation of the old one. `implied_by` is the first file that implies the event.
    """

    def build_event_ref(
        uri: Column, event: str, arrived: Column | bool = False
    ) -> Column:
        return struct(
            uri.alias("invitee_uri"),
            lit(event).alias("missing_event"),
            lit(arrived).alias("arrived"),
        )

    invitee_uri = col("invitee_uri")
    old_invitee_uri = when(is_event(CREATED), col("old_invitee_uri"))
    event_refs = array(
        build_event_ref(invitee_uri, CREATED, arrived=is_event(CREATED)),
        build_event_ref(when(is_event(CANCELED), invitee_uri), CANCELED, arrived=True),
        build_event_ref(when(is_event(CANCELED), col("new_invitee_uri")), CREATED),
        build_event_ref(old_invitee_uri, CREATED),
        build_event_ref(old_invitee_uri, CANCELED),
    )
    referenced_events = (
        documents(
            raw_webhooks,
            "webhook_event_type",
            "invitee_uri",
            "old_invitee_uri",
            "new_invitee_uri",
        )
        .filter(is_event(CREATED, CANCELED, NO_SHOW))
        .select(
            inline(event_refs),
            struct(col("source_file").alias("implied_by"), "account_id").alias("proof"),
        )
        .filter(col("invitee_uri").isNotNull())
    )
    return (
        group_by_hashed_keys(referenced_events, "invitee_uri", "missing_event")
        .agg(bool_or("arrived").alias("arrived"), F.min("proof").alias("proof"))
        .filter(~col("arrived"))
        .select("invitee_uri", "missing_event", "proof.*")
    )


def compute_delivery_lag(
    raw_webhooks: DataFrame, late_after_seconds: float = 3600
) -> DataFrame:
    """Compute daily webhook delivery lag statistics, which indicate when a day's metrics become reliable."""
    lag = (
        micros_between(col("created_at"), instant(col("s3_last_modified")))
        / MICROS_PER_SECOND
    )
    lags = materialize(
        documents(raw_webhooks, "created_at")
        .groupBy("source_file")
        .agg(
            F.min(utc_date(col("created_at"))).alias("event_date"),
            F.min(lag).alias("lag"),
        )
        .filter(col("lag").isNotNull())
        .drop("source_file")
    )
    daily_stats = lags.groupBy("event_date").agg(
        count("*").alias("files"),
        count_if(col("lag") > late_after_seconds).alias("late_files"),
        F.max("lag").alias("max_lag_seconds"),
    )
    percentiles = {"median_lag_seconds": 0.5, "p99_lag_seconds": 0.99}
    return daily_stats.join(
        exact_percentiles(lags, ["event_date"], "lag", percentiles), "event_date"
    ).select("event_date", "files", "late_files", *percentiles, "max_lag_seconds")


def find_unmapped_pages(raw_webhooks: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Find booking pages missing from the channel map. Many UTM-tagged bookings suggest an unmapped campaign."""
    booking_keys = ["event_type_uri", "invitee_uri"]
    return (
        creations(raw_webhooks, *booking_keys, "utm_source", "created_at")
        .dropna(subset=booking_keys)
        .join(channel_map, "event_type_uri", "left_anti")
        .groupBy(*booking_keys)
        .agg(
            bool_or(normalized(col("utm_source")).isNotNull()).alias("tagged"),
            F.min("created_at").alias("first_booked_at"),
            F.max("created_at").alias("last_booked_at"),
        )
        .groupBy("event_type_uri")
        .agg(
            count("*").alias("bookings"),
            count_if("tagged").alias("tracked_bookings"),
            F.min("first_booked_at").alias("first_booked_at"),
            F.max("last_booked_at").alias("last_booked_at"),
        )
    )


def reconcile_webhooks(raw_webhooks: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Count each account's bronze rows that reach the daily calls table and those dropped at each stage."""
    drop_conditions = {
        "malformed_rows": ~col("well_formed"),
        "other_event_rows": ~is_event(CREATED).eqNullSafe(True),
        "unmapped_rows": coalesce("marketing_channel", lit(UNTRACKED_CHANNEL))
        == UNTRACKED_CHANNEL,
        "undated_rows": leading_date(col("event_start_time")).isNull(),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in drop_conditions.items()),
        lit("gold_rows"),
    )
    parsed = with_fields(
        raw_webhooks, "webhook_event_type", "event_type_uri", "event_start_time"
    )
    return (
        with_channel(parsed, channel_map, "left")
        .select("account_id", outcome.alias("fate"))
        .groupBy("account_id")
        .agg(
            count("*").alias("bronze_rows"),
            *(
                count_if(col("fate") == name).alias(name)
                for name in (*drop_conditions, "gold_rows")
            ),
        )
    )
