"""Daily spend time series: spike detection, adstock, zero-booking streaks and as-of joins to bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    lag,
    last,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from bookyield.functions.money import total
from bookyield.operators.daily import day_range_window, fill_missing_days
from bookyield.operators.keys import null_safe_lookup
from bookyield.operators.reuse import materialize
from bookyield.reports.ledger import SERIES_KEY, day_with_bookings, aggregate_totals

# Tolerance that prevents floating-point error from flagging a day that is exactly at the threshold.
_SPIKE_MARGIN = 0.001


def detect_spikes(
    spend: DataFrame,
    spike_factor: float = 3,
    lookback_days: int = 14,
    min_days: int = 7,
) -> DataFrame:
    """Return days whose spend exceeds `spike_factor` times the median of the previous `lookback_days` days.

    The lookback window must contain at least `min_days` days with spend records.
    """
    sample_size = size("earlier")
    lower_median, upper_median = (
        get("earlier", (position / 2).cast("int"))
        for position in (sample_size - 1, sample_size)
    )
    median = (lower_median + upper_median) / 2
    amount = col("spend")
    baseline = col("usual_spend")
    return (
        spend.groupBy(*SERIES_KEY, "spend_date")
        .agg(F.round(total("spend"), 2).alias("spend"))
        .withColumn(
            "earlier",
            sort_array(
                collect_list("spend").over(
                    day_range_window(SERIES_KEY, -lookback_days, -1, "spend_date")
                )
            ),
        )
        .filter(sample_size >= min_days)
        .select(*SERIES_KEY, "spend_date", "spend", median.alias("usual_spend"))
        .filter((baseline > 0) & (amount - spike_factor * baseline > _SPIKE_MARGIN))
        .withColumn("spike_ratio", amount / baseline)
    )


def compute_adstock(spend: DataFrame, retention: float = 0.5) -> DataFrame:
    """Compute daily geometric adstock: the day's spend plus `retention` times the previous day's adstock.

    The recurrence is unrolled by recursive doubling: the sum over the last n days plus the decayed sum from n days
    earlier gives the sum over 2n days. This repeats until the span covers any possible date range or the decay factor
    is exactly zero. All steps share one shuffle and one sort.
    """
    if not 0 <= retention <= 1:
        raise ValueError(f"The retention must lie between 0 and 1, not {retention}.")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    daily_spend = spend.groupBy(*SERIES_KEY, col("spend_date").alias("day")).agg(
        total("spend").alias("spend")
    )
    daily_adstock = fill_missing_days(
        daily_spend, SERIES_KEY, zero=["spend"]
    ).withColumn("carried_spend", col("spend"))
    span_days = 1
    while span_days <= date.max.toordinal() and retention**span_days > 0:
        lagged_adstock = lag("carried_spend", span_days, 0.0).over(series_window)
        daily_adstock = daily_adstock.withColumn(
            "carried_spend",
            col("carried_spend") + retention**span_days * lagged_adstock,
        )
        span_days *= 2
    return daily_adstock


def find_zero_booking_streaks(
    ledger: DataFrame, significance_level: float = 0.01
) -> DataFrame:
    """Find statistically significant streaks of days with spend but no bookings, e.g. from a broken booking link.

    A streak runs from one day with bookings to the next, or to the end of the series. `expected_bookings` is the
    streak's spend divided by the series' cost per booking. A streak is reported if the Poisson probability of zero
    bookings is at most `significance_level`. Days after the account's last booking on any channel are excluded,
    since their webhooks may arrive late.
    """
    account_window = Window.partitionBy("account_id")
    series_window = Window.partitionBy(*SERIES_KEY)
    has_bookings = col("bookings") > 0
    is_spend_only = ~has_bookings & (col("spend") > 0)
    streaks = (
        aggregate_totals(ledger, *SERIES_KEY, "day")
        .withColumn("last_booked", F.max(day_with_bookings()).over(account_window))
        .withColumn("spell", count_if(has_bookings).over(series_window.orderBy("day")))
        .filter((col("spell") > 0) & (col("day") <= col("last_booked")))
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.sum("bookings").alias("bookings"),
            total(greatest("spend", lit(0.0))).alias("paid"),
            F.min(when(is_spend_only, col("day"))).alias("first_day"),
            F.max(when(is_spend_only, col("day"))).alias("last_day"),
            count_if(is_spend_only).alias("paid_days"),
            total(when(is_spend_only, col("spend"))).alias("spend"),
        )
    )
    bookings_per_unit_spend = try_divide(
        F.sum("bookings").over(series_window), total("paid", over=series_window)
    )
    return (
        streaks.withColumn("expected_bookings", col("spend") * bookings_per_unit_spend)
        .filter(exp(-col("expected_bookings")) <= significance_level)
        .drop("spell", "bookings", "paid")
    )


def join_spend_as_of(dated_bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Join each booking to the latest day with positive spend for its account and channel, on or before its date.

    The latest spend is forward-filled once per series and day, and bookings then look it up by that key.
    This avoids a range join.
    """
    join_keys = [*SERIES_KEY, "day"]
    bookings = materialize(dated_bookings.select("invitee_uri", *join_keys))
    spend_records = spend.select(*SERIES_KEY, col("spend_date").alias("day"), "spend")
    spend_struct = when(
        F.max("spend") > 0,
        struct(col("day").alias("spend_date"), total("spend").alias("day_spend")),
    )
    spend_lookup = (
        spend_records.unionByName(bookings.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(spend_struct.alias("paid"))
        .withColumn(
            "paid",
            last("paid", ignorenulls=True).over(
                Window.partitionBy(*SERIES_KEY).orderBy("day")
            ),
        )
    )
    return null_safe_lookup(bookings, spend_lookup, join_keys).select(
        "invitee_uri",
        "marketing_channel",
        col("day").alias("booked_on"),
        "paid.*",
        datediff("day", "paid.spend_date").alias("days_since_spend"),
    )
