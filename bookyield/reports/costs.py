"""Cost per booking by day, week, month, period and campaign. Most reports take the output of `ledger.entries`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    rank,
    trunc,
    try_divide,
    when,
)

from bookyield.functions.money import total
from bookyield.functions.text import normalize_tag
from bookyield.functions.times import format_year_month, week_start
from bookyield.operators.daily import day_range_window, fill_missing_days
from bookyield.operators.keys import null_safe_lookup
from bookyield.operators.reuse import materialize
from bookyield.reports.ledger import (
    SERIES_KEY,
    day_with_bookings,
    day_with_spend,
    aggregate_totals,
)

ALL = "all"
UNALLOCATED = "(unallocated)"


def _with_cost_per_booking(df: DataFrame) -> DataFrame:
    return df.withColumn("cost_per_booking", try_divide("spend", "bookings"))


def daily_cost(ledger: DataFrame) -> DataFrame:
    """Compute cost per booking by account, channel and day."""
    return _with_cost_per_booking(aggregate_totals(ledger, *SERIES_KEY, "day"))


def aligned_cost(ledger: DataFrame) -> DataFrame:
    """Compute each channel's cost per booking over the overlap of its spend and booking date ranges.

    The all-time cost is overstated wherever spend was recorded before the first webhook.
    """
    channel_window = Window.partitionBy("marketing_channel")
    start_dates = [
        F.min(day_col).over(channel_window)
        for day_col in (day_with_spend(), day_with_bookings())
    ]
    end_dates = [
        F.max(day_col).over(channel_window)
        for day_col in (day_with_spend(), day_with_bookings())
    ]
    has_spend_and_bookings = start_dates[0].isNotNull() & start_dates[1].isNotNull()
    overlapping_days = (
        aggregate_totals(ledger, "marketing_channel", "day")
        .withColumns(
            {
                "period_start": when(has_spend_and_bookings, greatest(*start_dates)),
                "period_end": least(*end_dates),
            }
        )
        .filter(col("day").between(col("period_start"), col("period_end")))
    )
    return _with_cost_per_booking(
        aggregate_totals(
            overlapping_days, "marketing_channel", "period_start", "period_end"
        ).fillna({"spend": 0})
    )


def rolling_cost(ledger: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute cost per booking over the trailing `window_days` days, daily from a series' first spend to its last."""
    series_window = Window.partitionBy(*SERIES_KEY)
    trailing_window = day_range_window(SERIES_KEY, 1 - window_days, 0)
    spend_col = f"spend_{window_days}d"
    bookings_col = f"bookings_{window_days}d"
    daily_totals = (
        aggregate_totals(ledger, *SERIES_KEY, "day")
        .withColumns(
            {
                "first": F.min(day_with_spend()).over(series_window),
                "last": F.max(day_with_spend()).over(series_window),
            }
        )
        .filter(col("day").between(date_sub("first", window_days - 1), col("last")))
        .fillna({"spend": 0})
    )
    return (
        fill_missing_days(daily_totals, SERIES_KEY, zero=["bookings", "spend"])
        .withColumns(
            {
                spend_col: total("spend", over=trailing_window),
                bookings_col: F.sum("bookings").over(trailing_window),
            }
        )
        .filter(col("day") >= col("first"))
        .select(
            *SERIES_KEY,
            "day",
            spend_col,
            bookings_col,
            try_divide(spend_col, bookings_col).alias(
                f"cost_per_booking_{window_days}d"
            ),
        )
    )


def monthly_rollup(ledger: DataFrame) -> DataFrame:
    """Compute cost per booking by month and channel, with subtotals for each dimension and a grand total."""
    dimensions = ["month", "marketing_channel"]
    grouping_level = (
        when(col("month").isNull() & col("marketing_channel").isNull(), "total")
        .when(col("month").isNull(), "channel")
        .when(col("marketing_channel").isNull(), "month")
        .otherwise("detail")
    )
    cube = (
        aggregate_totals(
            ledger, format_year_month(col("day")).alias("month"), "marketing_channel"
        )
        .cube(*dimensions)
        .agg(F.sum("bookings").alias("bookings"), total("spend").alias("spend"))
    )
    # A cube over empty input has no grand total, so union in a zero row to guarantee one.
    zero_row = ledger.sparkSession.range(1).select(lit(0).alias("bookings"))
    labels = (
        coalesce(dimension, lit(ALL)).alias(dimension) for dimension in dimensions
    )
    rollup = aggregate_totals(
        cube.unionByName(zero_row, allowMissingColumns=True),
        grouping_level.alias("level"),
        *labels,
    )
    return _with_cost_per_booking(rollup.fillna({"spend": 0}))


def change_drivers(ledger: DataFrame) -> DataFrame:
    """Decompose each account's month-over-month change in cost per booking into price and mix effects by channel.

    The account must have bookings in both months. `price_effect` is the change in the channel's cost per booking,
    weighted by its mean share of bookings. `mix_effect` is the change in that share times the channel's cost premium
    over the account. A channel with no bookings in one of the months has no price to compare, so its entire
    contribution is attributed to mix. The effects sum to the account's total change.
    """
    account_month_window = Window.partitionBy("account_id", "month")
    lag = col("lag")
    period_lags = {"before": 1, "now": 0}

    def delta(metric: str) -> Column:
        return col(f"{metric}_now") - col(f"{metric}_before")

    def mean(metric: str) -> Column:
        return (col(f"{metric}_now") + col(f"{metric}_before")) / 2

    agg_exprs = (
        F.sum(when(lag == lag_months, col(metric)).otherwise(0)).alias(
            f"{metric}_{period}"
        )
        for period, lag_months in period_lags.items()
        for metric in ("bookings", "spend")
    )
    month_pairs = (
        aggregate_totals(ledger, *SERIES_KEY, trunc("day", "month").alias("first_day"))
        .fillna({"spend": 0})
        .withColumn("lag", explode(lit(list(period_lags.values()))))
        .groupBy(
            *SERIES_KEY, format_year_month(add_months("first_day", lag)).alias("month")
        )
        .agg(*agg_exprs)
    )
    for period in period_lags:
        bookings, spend = col(f"bookings_{period}"), col(f"spend_{period}")
        numerators = {
            "share": bookings,
            "burden": spend,
            "account_cost": total(spend, over=account_month_window),
        }
        ratios = {
            f"{name}_{period}": try_divide(
                numerator, F.sum(bookings).over(account_month_window)
            )
            for name, numerator in numerators.items()
        }
        month_pairs = month_pairs.withColumns(
            ratios | {f"cost_{period}": try_divide(spend, bookings)}
        )

    price_effect = coalesce(mean("share") * delta("cost"), lit(0.0))
    mix_effect = delta("burden") - delta("share") * mean("account_cost") - price_effect
    account_cost_cols = [f"account_cost_{period}" for period in period_lags]
    return month_pairs.dropna(subset=account_cost_cols).select(
        "account_id",
        "month",
        "marketing_channel",
        *account_cost_cols,
        price_effect.alias("price_effect"),
        mix_effect.alias("mix_effect"),
    )


def weekly_leaderboard(ledger: DataFrame) -> DataFrame:
    """Rank each account's channels by weekly bookings, with cost per booking and week-over-week change in bookings."""
    rank_window = Window.partitionBy("account_id", "week_start").orderBy(
        desc("bookings")
    )
    previous_week_bookings = F.sum("bookings").over(
        day_range_window(SERIES_KEY, -7, -7, day="week_start")
    )
    weekly_totals = aggregate_totals(
        ledger,
        "account_id",
        week_start(col("day")).alias("week_start"),
        "marketing_channel",
    )
    return _with_cost_per_booking(weekly_totals.filter(col("bookings") > 0)).select(
        "account_id",
        "week_start",
        "marketing_channel",
        "bookings",
        rank().over(rank_window).alias("channel_rank"),
        "cost_per_booking",
        (col("bookings") - coalesce(previous_week_bookings, lit(0))).alias(
            "bookings_change"
        ),
    )


def allocate_spend_to_campaigns(ledger: DataFrame) -> DataFrame:
    """Allocate each account's monthly channel spend to campaigns in proportion to that month's bookings.

    The ledger must include `utm_campaign`. Spend in a month with no bookings is reported as unallocated.
    """
    allocation_keys = [*SERIES_KEY, "month"]
    campaign = when(col("bookings") > 0, normalize_tag(col("utm_campaign"))).otherwise(
        UNALLOCATED
    )
    campaign_totals = materialize(
        aggregate_totals(
            ledger,
            *SERIES_KEY,
            format_year_month(col("day")).alias("month"),
            campaign.alias("campaign"),
        )
    )
    monthly_totals = aggregate_totals(campaign_totals, *allocation_keys).select(
        *allocation_keys,
        col("bookings").alias("all_bookings"),
        coalesce("spend", lit(0.0)).alias("all_spend"),
    )
    booking_share = coalesce(try_divide("bookings", "all_bookings"), lit(1.0))
    return (
        null_safe_lookup(campaign_totals, monthly_totals, allocation_keys)
        .filter((col("bookings") > 0) | (col("all_bookings") == 0))
        .groupBy("marketing_channel", "campaign")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum(booking_share * col("all_spend")).alias("allocated_spend"),
        )
    )


def net_cost(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute each channel's cost per non-canceled booking and per distinct person with such a booking."""
    not_canceled = ~col("canceled")
    booking_counts = bookings.groupBy("marketing_channel").agg(
        count("*").alias("bookings"),
        count_if(not_canceled).alias("kept_bookings"),
        count_distinct(when(not_canceled, col("person"))).alias("people"),
    )
    return (
        booking_counts.join(
            spend.groupBy("marketing_channel").agg(total("spend").alias("spend")),
            "marketing_channel",
            "full",
        )
        .fillna(0, ["bookings", "kept_bookings", "people"])
        .withColumn("cost_per_kept_booking", try_divide("spend", "kept_bookings"))
        .withColumn("cost_per_person", try_divide("spend", "people"))
    )
