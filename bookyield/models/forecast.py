"""Forecast next week's bookings per account and channel to help plan the hosts' calendars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    floor,
    get,
    inline,
    least,
    lit,
    log10,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from bookyield.models.scored import ModelResult, report_metrics
from bookyield.operators.keys import lookup_small
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.reports.ledger import SERIES_KEY

_WEEK_DAY_OFFSETS = range(7)

# Candidate smoothing factors: the weight given to the latest weekly count when updating a series' level.
_SMOOTHING_FACTORS = [step / 10 for step in range(1, 11)]


def _build_series(dated_bookings: DataFrame, start: date) -> DataFrame:
    """Build one row per series with bookings before `start`.

    `history` is the total of past bookings, `weeks` holds their weekly counts, and `days` the seven forecast days.
    """
    days_from_start = datediff("day", lit(start))
    week = col("week")
    is_past = week < 0

    def build_forecast_day(day_offset: int) -> Column:
        def sum_bookings_where(condition: Column) -> Column:
            return F.sum(when(condition, col("by_weekday")[day_offset]).otherwise(0))

        return struct(
            date_add(lit(start), day_offset).alias("day"),
            sum_bookings_where(is_past).alias("on_weekday"),
            sum_bookings_where(week == -1).alias("week_before"),
            sum_bookings_where(week == 0).alias("actual_bookings"),
        )

    weekday_counts = array(
        *(
            count_if(pmod(days_from_start, lit(7)) == day_offset)
            for day_offset in _WEEK_DAY_OFFSETS
        )
    )
    weekly_counts = transform(
        sequence("first_week", lit(-1)),
        lambda week_offset: coalesce(col("counts")[week_offset], lit(0)),
    )
    return (
        dated_bookings.groupBy(*SERIES_KEY, floor(days_from_start / 7).alias("week"))
        .agg(F.count("*").alias("bookings"), weekday_counts.alias("by_weekday"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(when(is_past, col("bookings"))).alias("history"),
            F.min(week).alias("first_week"),
            map_from_entries(collect_list(struct(week, "bookings"))).alias("counts"),
            array(*map(build_forecast_day, _WEEK_DAY_OFFSETS)).alias("days"),
        )
        .filter(col("first_week") < 0)
        .select(*SERIES_KEY, "history", weekly_counts.alias("weeks"), "days")
    )


def _apply_exponential_smoothing(gain: Column) -> Column:
    """Smooth `weeks` with factor `gain`, returning the next `volume` and the total squared one-step-ahead `error`."""

    def update_state(state: Column, count: Column) -> Column:
        residual = count - state["volume"]
        level = state["volume"] + gain * residual
        sse = state["error"] + residual * residual
        return struct(level.alias("volume"), sse.alias("error"))

    initial_state = struct(
        get("weeks", 0).cast("double").alias("volume"), lit(0.0).alias("error")
    )
    return aggregate("weeks", initial_state, update_state)


def forecast_next_week(dated_bookings: DataFrame, start: date) -> ModelResult:
    """Forecast the seven days from `start`, using only earlier data.

    Weekly volume is estimated by exponential smoothing. High-volume series should track recent weeks more closely
    than sparse ones, so series of the same order of magnitude share the smoothing factor that minimises their
    historical error. Day-of-week seasonality is estimated per channel because most series are too sparse for it.
    """
    series = materialize(
        _build_series(dated_bookings, start)
        .withColumns(
            {
                "magnitude": floor(log10("history")),
                "fits": transform(
                    lit(_SMOOTHING_FACTORS), _apply_exponential_smoothing
                ),
            }
        )
        .drop("weeks")
    )
    candidate_errors = (
        struct(F.sum(col("fits")[index]["error"]), lit(index).alias("fit"))
        for index in range(len(_SMOOTHING_FACTORS))
    )
    best_fits = series.groupBy("magnitude").agg(
        least(*candidate_errors)["fit"].alias("best_fit")
    )
    # Laplace smoothing reduces noise in the weekday shares of low-volume channels.
    weekday_shares = (
        series.select("marketing_channel", "history", inline("days"))
        .groupBy("marketing_channel", "day")
        .agg(
            ((F.sum("on_weekday") + 1) / (F.sum("history") + 7)).alias("weekday_share")
        )
    )
    # Safe to broadcast: a bigint count spans at most 19 orders of magnitude.
    forecast_days = series.join(broadcast(best_fits), "magnitude").select(
        *SERIES_KEY,
        get("fits", "best_fit")["volume"].alias("weekly_volume"),
        inline("days"),
    )
    forecast = lookup_small(forecast_days, weekday_shares, ["marketing_channel", "day"])
    forecast = materialize(
        forecast.withColumn(
            "forecast_bookings", col("weekly_volume") * col("weekday_share")
        )
    )

    def compute_rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_bookings"), 2)))

    metrics = compute_aggregates(
        forecast,
        rmse=compute_rmse("forecast_bookings"),
        rmse_of_last_week=compute_rmse("week_before"),
    )
    predictions = forecast.select(
        *SERIES_KEY, "day", "actual_bookings", "forecast_bookings"
    )
    return report_metrics("bookings forecast", predictions, **metrics.asDict())
