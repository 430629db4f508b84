"""Booking reports: UTM tags, top ads, lead times, time slots, form answers and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    least,
    lit,
    product,
    row_number,
    struct,
    weekday,
    when,
)

from bookyield.functions.text import normalized, normalize_tag
from bookyield.functions.times import (
    hours_between,
    iana_zones,
    utc_date,
    utc_hour,
    to_local_time,
    week_start,
)
from bookyield.operators.graphs import trace_to_roots
from bookyield.operators.keys import lookup_small
from bookyield.operators.reuse import materialize, compute_aggregates

# Maps each lead time bucket to its exclusive upper bound in hours.
LEAD_TIME_BUCKETS = {
    "past": 0,
    "under_1d": 24,
    "under_3d": 72,
    "under_7d": 168,
    "7d_or_more": float("inf"),
}


def lead_time_hours() -> Column:
    """Return the hours from a booking's `created_at` to its meeting's `start_at`."""
    return hours_between(col("created_at"), col("start_at"))


def lead_time_bucket() -> Column:
    """Return the first bucket in `LEAD_TIME_BUCKETS` that matches the lead time, or 'unknown'."""
    return coalesce(
        *(
            when(lead_time_hours() < limit, bucket)
            for bucket, limit in LEAD_TIME_BUCKETS.items()
        ),
        lit("unknown"),
    )


def tags_by_channel(bookings: DataFrame) -> DataFrame:
    """Count bookings by channel, `utm_source` and `utm_medium` to expose mismatches between tags and booking pages."""
    tags = (
        normalize_tag(col(name)).alias(name) for name in ("utm_source", "utm_medium")
    )
    tag_counts = materialize(
        bookings.groupBy("marketing_channel", *tags).agg(count("*").alias("bookings"))
    )
    channel_totals = tag_counts.groupBy("marketing_channel").agg(
        F.sum("bookings").alias("channel_bookings")
    )
    return (
        lookup_small(tag_counts, channel_totals, ["marketing_channel"])
        .withColumn("channel_share", col("bookings") / col("channel_bookings"))
        .drop("channel_bookings")
    )


def top_ads(bookings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `utm_content` values with the most bookings for each account and channel.

    Spark also applies the rank limit before the window's shuffle, so even large accounts shuffle few rows.
    """
    group_keys = ["account_id", "marketing_channel"]
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("bookings"), "utm_content")
    )
    return (
        bookings.groupBy(
            *group_keys, normalized(col("utm_content")).alias("utm_content")
        )
        .agg(count("*").alias("bookings"))
        .filter(col("utm_content").isNotNull())
        .select(*group_keys, rank.alias("ad_rank"), "utm_content", "bookings")
        .filter(col("ad_rank") <= top_n)
    )


def lead_time_distribution(bookings: DataFrame) -> DataFrame:
    """Compute the booking count, mean lead time and cancellation rate per channel and lead time bucket."""
    return bookings.groupBy(
        "marketing_channel", lead_time_bucket().alias("lead_band")
    ).agg(
        count("*").alias("bookings"),
        avg(lead_time_hours()).alias("mean_lead_hours"),
        avg(col("canceled").cast("int")).alias("cancel_rate"),
    )


def slot_heatmap(bookings: DataFrame) -> DataFrame:
    """Count each channel's bookings by weekday (1 is Monday) and hour of `start_at` in the invitee's time zone."""
    local_start = to_local_time(
        col("start_at"), col("invitee_timezone"), iana_zones(bookings.sparkSession)
    )
    return (
        # Start times have low cardinality, so pre-aggregating leaves few time zone conversions.
        bookings.filter(col("start_at").isNotNull())
        .groupBy("marketing_channel", "start_at", "invitee_timezone")
        .count()
        .withColumn("local", local_start)
        .groupBy(
            "marketing_channel",
            (weekday(utc_date(col("local"))) + 1).alias("local_weekday"),
            utc_hour(col("local")).alias("local_hour"),
        )
        .agg(F.sum("count").alias("bookings"))
    )


def answer_summary(bookings: DataFrame) -> DataFrame:
    """Return response counts and the most frequent answer for each channel and question in `answers`."""
    answered_count = when(col("answer").isNotNull(), col("count")).otherwise(0)
    most_frequent = F.min(struct((-answered_count).alias("rarity"), "answer"))
    return (
        bookings.select("marketing_channel", inline("answers"))
        .filter(col("question").isNotNull())
        .groupBy(
            "marketing_channel", "question", normalized(col("answer")).alias("answer")
        )
        .count()
        .groupBy("marketing_channel", "question")
        .agg(
            F.sum("count").alias("asked"),
            F.sum(answered_count).alias("answered"),
            count("answer").alias("distinct_answers"),
            most_frequent["answer"].alias("top_answer"),
            F.max(answered_count).alias("top_answer_count"),
        )
    )


def weekly_outcomes(dated_bookings: DataFrame) -> DataFrame:
    """Count bookings by week, channel and outcome, using the `moved`, `canceled` and `no_show` flags."""
    rescheduled = col("moved")
    canceled = col("canceled")
    no_show = col("no_show")
    return (
        dated_bookings.groupBy(
            week_start(col("day")).alias("week_start"), "marketing_channel"
        )
        .agg(
            count("*").alias("bookings"),
            count_if(rescheduled).alias("rescheduled"),
            count_if(canceled & ~rescheduled).alias("canceled"),
            count_if(no_show & ~canceled).alias("no_shows"),
            count_if(~no_show & ~canceled).alias("kept"),
        )
        .withColumn("kept_rate", col("kept") / col("bookings"))
    )


def survival_curve(dated_bookings: DataFrame) -> DataFrame:
    """Compute each channel's Kaplan-Meier curve: the share of bookings not yet canceled, by days since booking.

    A raw cancellation rate is biased low because recent bookings have had less time to be canceled. Here a
    booking counts as `at_risk` until `canceled_at`, or until it is right-censored at the earlier of its meeting
    date and the latest booking date in the data. The result has a row for each day on which at least one
    booking is canceled or censored.
    """
    cohorts = materialize(
        dated_bookings.groupBy(
            "marketing_channel",
            "day",
            utc_date(col("start_at")).alias("meeting_day"),
            utc_date(col("canceled_at")).alias("cancel_day"),
        ).count()
    )
    censor_date = least(
        "meeting_day", lit(compute_aggregates(cohorts, last=F.max("day"))["last"])
    )
    cancellation_observed = col("cancel_day") <= censor_date
    duration_days = greatest(datediff(least("cancel_day", censor_date), "day"), lit(0))
    duration_window = Window.partitionBy("marketing_channel").orderBy(
        "days_after_booking"
    )
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        cohorts.groupBy("marketing_channel", duration_days.alias("days_after_booking"))
        .agg(
            F.sum("count").alias("ending"),
            F.sum(when(cancellation_observed, col("count")).otherwise(0)).alias(
                "canceled"
            ),
        )
        .withColumn("at_risk", F.sum("ending").over(at_risk_window))
        .withColumn(
            "standing_share",
            product(1 - col("canceled") / col("at_risk")).over(duration_window),
        )
        .select(
            "marketing_channel",
            "days_after_booking",
            "at_risk",
            "canceled",
            "standing_share",
        )
    )


def trace_reschedule_origins(bookings: DataFrame) -> DataFrame:
    """Trace each booking to its original via `old_invitee_uri`, so a rescheduled call is attributed only once.

    `origin_uri`, `moves` and `origin_channel` are null for bookings whose reschedule links form a cycle.
    """
    nodes = bookings.select("invitee_uri", "old_invitee_uri", "marketing_channel").toDF(
        "node", "parent", "channel"
    )
    return trace_to_roots(materialize(nodes)).select(
        col("node").alias("invitee_uri"),
        col("root.node").alias("origin_uri"),
        col("steps").cast("int").alias("moves"),
        col("root.channel").alias("origin_channel"),
    )
