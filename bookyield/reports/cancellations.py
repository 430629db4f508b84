"""Cancellation reports: who cancels and why, and which campaigns have unusually high loss rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    struct,
    when,
)

from bookyield.functions.text import normalize_tag
from bookyield.functions.times import hours_between
from bookyield.operators.keys import group_by_hashed_keys, null_safe_lookup
from bookyield.operators.reuse import materialize
from bookyield.sources.webhooks import CANCELED, documents, is_event, with_channel


def summarize_reasons(
    raw_webhooks: DataFrame, channel_map: DataFrame, short_notice_hours: float = 24
) -> DataFrame:
    """Aggregate cancellations by channel, canceler type and reason, including those without a creation event.

    Cancellations are deduplicated per booking, keeping the smallest source file name. `moved` counts reschedules,
    and `short_notice` counts cancellations made less than `short_notice_hours` before the start time, or after it.
    """
    fields = (
        "webhook_event_type",
        "invitee_uri",
        "event_type_uri",
        "created_at",
        "start_at",
        "rescheduled",
    )
    events = documents(raw_webhooks, *fields, "canceler_type", "cancel_reason")
    cancellations = with_channel(
        events.filter(is_event(CANCELED) & isnotnull("invitee_uri")), channel_map
    )
    details = struct(
        "marketing_channel",
        normalize_tag(col("canceler_type")).alias("canceled_by"),
        normalize_tag(col("cancel_reason")).alias("reason"),
        "rescheduled",
        hours_between(col("created_at"), col("start_at")).alias("notice"),
    )
    return (
        group_by_hashed_keys(cancellations, "invitee_uri")
        .agg(min_by(details, "source_file").alias("first"))
        .select("first.*")
        .groupBy("marketing_channel", "canceled_by", "reason")
        .agg(
            count("*").alias("cancellations"),
            count_if("rescheduled").alias("moved"),
            count_if(col("notice") < short_notice_hours).alias("short_notice"),
            avg("notice").alias("mean_notice_hours"),
        )
    )


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0)


def campaign_losses(bookings: DataFrame, significance_level: float = 0.05) -> DataFrame:
    """Compute each campaign's loss rate (cancellations and no-shows) and test it against its account's rate.

    Rescheduled bookings are excluded because their replacements are counted. `chance` is an upper bound on the
    p-value under the null hypothesis that all of an account's campaigns share one loss rate: the Chernoff bound,
    Bonferroni-corrected for the number of campaigns. Unlike a normal approximation, it also holds for small samples.
    `is_weak` is true when `chance` is at most `significance_level`.
    """
    booking_count = col("bookings")
    lost_count = col("lost")
    baseline_rate = col("account_loss_rate")
    campaign_stats = materialize(
        bookings.filter(~col("moved"))
        .groupBy("account_id", normalize_tag(col("utm_campaign")).alias("campaign"))
        .agg(
            count("*").alias("bookings"),
            count_if(col("canceled") | col("no_show")).alias("lost"),
        )
    )
    account_stats = campaign_stats.groupBy("account_id").agg(
        count("*").alias("campaigns"),
        (F.sum(lost_count) / F.sum(booking_count)).alias("account_loss_rate"),
    )
    log_likelihood_ratio = _log_likelihood_ratio_term(
        lost_count, booking_count * baseline_rate
    ) + _log_likelihood_ratio_term(
        booking_count - lost_count, booking_count * (1 - baseline_rate)
    )
    p_value_bound = least(
        when(
            lost_count / booking_count > baseline_rate,
            col("campaigns") * exp(-log_likelihood_ratio),
        ),
        lit(1.0),
    )
    return (
        null_safe_lookup(campaign_stats, account_stats, ["account_id"])
        .select(
            *campaign_stats.columns,
            (lost_count / booking_count).alias("loss_rate"),
            baseline_rate,
            p_value_bound.alias("chance"),
        )
        .withColumn("is_weak", col("chance") <= significance_level)
    )
