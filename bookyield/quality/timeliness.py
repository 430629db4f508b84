"""Timeliness checks: source freshness, nowcasts for late-arriving data, and restatements after month-end close."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from bookyield.functions.money import total
from bookyield.functions.times import instant, format_year_month, utc_date
from bookyield.operators.keys import skew_safe_join
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.sources.spend import (
    build_download_history,
    filter_valid_downloads,
    explode_valid_lines,
    with_lines,
)
from bookyield.sources.webhooks import documents


def _arrival_day() -> Column:
    """Return the webhook's UTC arrival date, falling back to the date it was sent."""
    return utc_date(coalesce(instant(col("s3_last_modified")), "created_at"))


def check_freshness(
    raw_webhooks: DataFrame, raw_spend: DataFrame, today: date | None = None
) -> DataFrame:
    """Report days since each account's last webhook and spend data, and flag stale sources.

    Webhooks use their arrival date. Spend uses its spend date, since a stalled feed still serves its old files;
    lines dated after their load date are ignored. A source `is_stale` if its current gap is longer than any
    previous gap. The current gap is measured up to `today`, which defaults to the source's latest date across
    all accounts.
    """
    source_keys = ["account_id", "source"]
    webhook_days = documents(raw_webhooks, "created_at").select(
        "account_id", lit("webhooks"), _arrival_day()
    )
    spend_lines = explode_valid_lines(with_lines(raw_spend)).filter(
        col("spend_date") <= col("load_date")
    )
    active_days = webhook_days.union(
        spend_lines.select("account_id", lit("spend"), "spend_date")
    ).toDF(*source_keys, "day")
    gap_days = (
        datediff(
            "day", lag("day").over(Window.partitionBy(*source_keys).orderBy("day"))
        )
        - 1
    )
    activity = materialize(
        active_days.filter(col("day").isNotNull())
        .distinct()
        .withColumn("pause", coalesce(gap_days, lit(0)))
        .groupBy(*source_keys)
        .agg(F.max("day").alias("last_day"), F.max("pause").alias("longest_pause_days"))
    )
    as_of_dates = activity.groupBy("source").agg(
        coalesce(lit(today), F.max("last_day")).alias("today")
    )
    return (
        skew_safe_join(activity, as_of_dates, ["source"])
        .select(*activity.columns, datediff("today", "last_day").alias("silent_days"))
        .withColumn("is_stale", col("silent_days") > col("longest_pause_days"))
    )


def nowcast_bookings(dated_bookings: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Return observed daily bookings per channel and the expected count once late webhooks arrive.

    Uses the chain-ladder method, measuring each day's age from the latest arrival. Among bookings at least n days
    old, factor n is the count received within n - 1 days divided by the count received within n days.
    `completeness` is the product of the factors for all n greater than the day's age. The raw delay distribution
    would overestimate completeness, since only short delays are observable for recent days.

    Bookings whose `s3_last_modified` is unparseable, before their day or over `max_delay_days` after it are counted
    but excluded from the factors. `expected_bookings` is null if no booking has ever arrived within the day's age.
    """
    delay = col("delay")
    step = col("step")
    count = col("count")
    arrival_delay = datediff(utc_date(instant(col("s3_last_modified"))), "day")
    delay_counts = materialize(
        dated_bookings.groupBy(
            "marketing_channel", "day", arrival_delay.alias("delay")
        ).count()
    )
    today = compute_aggregates(delay_counts, today=F.max(unix_date("day") + delay))[
        "today"
    ]
    age = greatest(
        least(lit(today).cast("int") - unix_date("day"), lit(max_delay_days)), lit(0)
    )

    observations = delay_counts.filter(delay.between(0, max_delay_days)).withColumn(
        "step", explode(sequence(delay, age))
    )
    completion_factor = F.sum(when(delay < step, count).otherwise(0)) / F.sum(count)
    # Safe to collect: at most one row per day of delay.
    factors = sorted(observations.groupBy("step").agg(completion_factor).collect())
    completeness_by_age = [
        math.prod((factor for n, factor in factors if n > days), start=1.0)
        for days in range(max_delay_days + 1)
    ]
    return (
        delay_counts.groupBy("marketing_channel", "day")
        .agg(F.sum(count).alias("bookings"))
        .withColumn("completeness", lit(completeness_by_age)[age])
        .withColumn("expected_bookings", try_divide("bookings", "completeness"))
    )


def compute_cost_restatement(
    dated_bookings: DataFrame, raw_spend: DataFrame, closing_days: int = 3
) -> DataFrame:
    """Compare each channel's monthly bookings, spend and cost per booking at month-end close with current values.

    A month closes `closing_days` full days after it ends. The closing snapshot includes bookings whose webhooks had
    arrived by then and the latest valid download of each spend file at that time. Large differences mean the close
    should be later to capture late webhooks and revisions. `dated_bookings` must include `s3_last_modified`.
    """
    day_after_close = date_add(last_day("day"), closing_days + 1)

    def is_before_close(timestamp_col: str) -> Column:
        return (col(timestamp_col) < day_after_close.cast("string")).eqNullSafe(True)

    history = build_download_history(
        filter_valid_downloads(raw_spend),
        following={"replaced_at": col("download_timestamp")},
    )
    flagged_spend = (
        explode_valid_lines(history)
        .withColumnRenamed("spend_date", "day")
        .withColumn(
            "at_close",
            is_before_close("download_timestamp") & ~is_before_close("replaced_at"),
        )
        .withColumn("now", col("replaced_at").isNull())
    )
    flagged_bookings = dated_bookings.withColumns(
        {"at_close": _arrival_day() < day_after_close, "now": lit(True)}
    )

    def build_metrics(snapshot: str) -> list[Column]:
        bookings = count_if(col(snapshot) & col("invitee_uri").isNotNull())
        spend = total(when(col(snapshot), col("spend")))
        metrics = {
            "bookings": bookings,
            "spend": spend,
            "cost": try_divide(spend, bookings),
        }
        return [value.alias(f"{name}_{snapshot}") for name, value in metrics.items()]

    return (
        flagged_bookings.unionByName(flagged_spend, allowMissingColumns=True)
        .filter(col("at_close") | col("now"))
        .groupBy(format_year_month(col("day")).alias("month"), "marketing_channel")
        .agg(*build_metrics("at_close"), *build_metrics("now"))
    )
