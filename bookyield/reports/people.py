"""Retention cohorts, contact history and identity resolution. A `person` is a normalized email address.

A placeholder address can be a hot key with a large share of all bookings, so these reports never sort one
person's bookings in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    first,
    lit,
    max_by,
    min_by,
    struct,
)

from bookyield.functions.text import phone_digits
from bookyield.functions.times import SECONDS_PER_HOUR, periods_since_epoch, week_start
from bookyield.operators.graphs import connected_components
from bookyield.operators.keys import group_by_hashed_keys, skew_safe_join
from bookyield.operators.reuse import materialize
from bookyield.operators.timeline import along_timeline


def retention_cohorts(dated_bookings: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and channel of each person's first booking.

    Reschedules, identified by `old_invitee_uri`, do not count as repeat bookings.
    """
    active_weeks = (
        dated_bookings.filter(
            col("person").isNotNull() & col("old_invitee_uri").isNull()
        )
        .groupBy("person", week_start(col("day")).alias("week"))
        .agg(
            min_by("marketing_channel", struct("created_at", "invitee_uri")).alias(
                "channel"
            )
        )
    )
    person_window = Window.partitionBy("person").orderBy("week")
    cohort_cols = {
        "cohort_week": first("week").over(person_window),
        "first_channel": first("channel").over(person_window),
    }
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("people").over(Window.partitionBy(*cohort_cols))
    return (
        active_weeks.withColumns(cohort_cols)
        .groupBy(*cohort_cols, week_offset.alias("weeks_later"))
        .agg(count("*").alias("people"))
        .withColumn("cohort_share", col("people") / cohort_size)
    )


def contact_history(dated_bookings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's name and time zone, with version numbers and validity ranges."""
    hour_bucket = periods_since_epoch(col("valid_from"), SECONDS_PER_HOUR)
    along_person_timeline = partial(
        along_timeline, keys=["email"], order=["valid_from"], period=hour_bucket
    )
    contact = struct(
        col("invitee_full_name").alias("full_name"),
        col("invitee_timezone").alias("timezone"),
    )
    snapshots = (
        dated_bookings.filter(col("person").isNotNull())
        .groupBy(col("person").alias("email"), col("created_at").alias("valid_from"))
        .agg(max_by(contact, "invitee_uri").alias("contact"))
    )
    snapshots_with_previous = along_person_timeline(
        snapshots, previous={"before": col("contact")}
    )
    changes = snapshots_with_previous.filter(~col("contact").eqNullSafe(col("before")))
    versions = along_person_timeline(
        changes, following={"valid_to": col("valid_from")}, running={"version": lit(1)}
    )
    return versions.select(
        "email", col("version").cast("int"), "contact.*", "valid_from", "valid_to"
    )


def resolve_lead_identities(bookings: DataFrame) -> DataFrame:
    """Cluster bookings linked by a shared `person` or `phone_number`, directly or transitively.

    Shared values are never expanded into pairs of bookings. Each phone number is represented by the smallest email
    address used with it, so the graph contains only addresses that share a phone number with another address.
    """
    # The suffixes prevent collisions between an email, a phone number and a URI with the same string value.
    contacts = materialize(
        bookings.select(
            "invitee_uri",
            concat("person", lit(" email")).alias("email"),
            concat(phone_digits(col("phone_number")), lit(" phone")).alias("phone"),
        )
    )
    has_phone = col("phone").isNotNull()
    canonical_emails = group_by_hashed_keys(contacts.filter(has_phone), "phone").agg(
        F.min("email").alias("owner")
    )
    node_id = coalesce("email", "owner", "phone", concat("invitee_uri", lit(" alone")))
    booking_edges = materialize(
        skew_safe_join(
            contacts.filter(has_phone),
            canonical_emails.select("phone", "owner"),
            ["phone"],
        )
        .unionByName(contacts.filter(~has_phone), allowMissingColumns=True)
        .select("invitee_uri", node_id.alias("node"), col("owner").alias("neighbour"))
    )
    booking_components = skew_safe_join(
        booking_edges, connected_components(booking_edges), ["node"], "left"
    )
    cluster_members = materialize(
        booking_components.select(
            "invitee_uri", coalesce("component", "node").alias("lead")
        )
    )
    cluster_stats = cluster_members.groupBy("lead").agg(
        F.min("invitee_uri").alias("lead_id"), count("*").alias("lead_bookings")
    )
    return skew_safe_join(cluster_members, cluster_stats, ["lead"]).drop("lead")
