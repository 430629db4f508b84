"""Host calendar reports: weekly load, double bookings and refills of canceled slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, struct, when

from bookyield.functions.times import (
    SECONDS_PER_HOUR,
    hours_between,
    periods_since_epoch,
    utc_date,
    week_start,
)
from bookyield.operators.keys import group_by_hashed_keys, skew_safe_join
from bookyield.operators.reuse import materialize
from bookyield.operators.timeline import along_timeline
from bookyield.sources.bookings import bookings


def _get_hosted_bookings(raw_webhooks: DataFrame) -> DataFrame:
    """Return bookings from all booking pages that have a host and a meeting that ends after it starts."""
    return (
        bookings(
            raw_webhooks,
            None,
            "webhook_created_by",
            "event_uri",
            "start_at",
            "end_at",
            "source_file",
            "canceled",
        )
        .withColumnRenamed("webhook_created_by", "host")
        .dropna(subset=["host", "event_uri"])
        .filter(col("start_at") < col("end_at"))
    )


def get_active_meetings(raw_webhooks: DataFrame) -> DataFrame:
    """Return one row per host and meeting that has non-canceled bookings, with their count as `invitees`.

    Covers all booking pages. If a group meeting's bookings have conflicting times, the booking with the smallest
    source file name takes precedence.
    """
    active_bookings = _get_hosted_bookings(raw_webhooks).filter(~col("canceled"))
    return (
        group_by_hashed_keys(active_bookings, "host", "event_uri")
        .agg(
            min_by(struct("start_at", "end_at"), "source_file").alias("times"),
            count("*").alias("invitees"),
        )
        .select("host", "event_uri", "times.*", "invitees")
    )


def weekly_load(host_meetings: DataFrame) -> DataFrame:
    """Aggregate each host's meetings, invitees and hours by the week in which the meetings start."""
    return host_meetings.groupBy(
        "host", week_start(utc_date(col("start_at"))).alias("week_start")
    ).agg(
        count("*").alias("meetings"),
        F.sum("invitees").alias("invitees"),
        F.sum(hours_between(col("start_at"), col("end_at"))).alias("meeting_hours"),
    )


def find_double_bookings(host_meetings: DataFrame) -> DataFrame:
    """Return the meetings from `get_active_meetings` that overlap others of the same host, with the overlap count.

    Uses a sweep line instead of a self-join. The overlap count is the number of meetings started before a meeting's
    end, minus those ended by its start, minus one for itself; both are running counts over the host's start and end
    times. Meetings in the same slot are pre-aggregated and share one result, so a skewed slot's rows are never sorted.
    """
    slot_keys = ["host", "start_at", "end_at"]
    meetings = materialize(host_meetings.select("event_uri", *slot_keys))
    is_start = col("is_start")
    meeting_count = col("count")
    boundaries = (
        meetings.groupBy(*slot_keys)
        .count()
        .withColumn("is_start", explode(lit([True, False])))
        .withColumn("at", when(is_start, col("start_at")).otherwise(col("end_at")))
    )
    running_counts = along_timeline(
        boundaries,
        ["host"],
        # Sort ends before starts at the same timestamp, so back-to-back meetings do not count as overlapping.
        ["at", "is_start", "start_at", "end_at"],
        periods_since_epoch(col("at"), SECONDS_PER_HOUR),
        running={
            "begun": when(is_start, meeting_count).otherwise(0),
            "over": when(is_start, 0).otherwise(meeting_count),
        },
    )
    overlap_count = F.sum(when(is_start, -col("over")).otherwise(col("begun"))) - 1
    slot_overlaps = running_counts.groupBy(*slot_keys).agg(
        overlap_count.alias("overlapping_meetings")
    )
    return skew_safe_join(
        meetings, slot_overlaps.filter(col("overlapping_meetings") > 0), slot_keys
    ).select("host", "event_uri", "start_at", "end_at", "overlapping_meetings")


def slot_refills(raw_webhooks: DataFrame) -> DataFrame:
    """Compute the hours freed by cancellations and the hours refilled by other meetings, per host and week.

    A meeting's time is freed once all its bookings are canceled, and overlapping freed time is counted once. A sweep
    line splits the calendar into intervals at every start and end, and each interval is assigned to the week in which
    it starts. Running counts track the meetings covering each interval, which avoids pairwise comparisons.
    """
    delta = col("step")
    boundary_time = col("at")
    is_canceled = col("meeting.canceled")
    meeting_details = min_by(
        struct("start_at", "end_at", "canceled"), struct("canceled", "source_file")
    )
    boundaries = (
        group_by_hashed_keys(_get_hosted_bookings(raw_webhooks), "host", "event_uri")
        .agg(meeting_details.alias("meeting"))
        .withColumn("step", explode(lit([1, -1])))
        .groupBy(
            "host",
            when(delta > 0, col("meeting.start_at"))
            .otherwise(col("meeting.end_at"))
            .alias("at"),
        )
        .agg(
            F.sum(delta).alias("begin"),
            F.sum(when(is_canceled, delta).otherwise(0)).alias("begin_called_off"),
        )
    )
    count_deltas = {"meetings": col("begin"), "called_off": col("begin_called_off")}
    hour_bucket = periods_since_epoch(boundary_time, SECONDS_PER_HOUR)
    intervals = along_timeline(
        boundaries,
        ["host"],
        ["at"],
        hour_bucket,
        following={"until": boundary_time},
        running=count_deltas,
    )
    interval_hours = hours_between(boundary_time, col("until"))
    is_refilled = col("meetings") > col("called_off")
    return (
        intervals.filter(col("called_off") > 0)
        .groupBy("host", week_start(utc_date(boundary_time)).alias("week_start"))
        .agg(
            F.sum(interval_hours).alias("freed_hours"),
            F.sum(when(is_refilled, interval_hours).otherwise(0)).alias(
                "refilled_hours"
            ),
        )
        .withColumn("refill_rate", col("refilled_hours") / col("freed_hours"))
    )
