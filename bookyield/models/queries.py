"""Entry points that train each model from an input directory or a warehouse. Evaluation metrics are logged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookyield.models import cancellation, forecast, response, segments, tracking
from bookyield.reports import ledger
from bookyield.sources.inputs import Inputs
from bookyield.sources.spend import get_tracked_spend

TRAINING_CUTOFF = date(2025, 3, 20)
FORECAST_START = date(2025, 4, 12)
SEGMENT_DAY = date(2025, 4, 26)


def cancellation_risk_model(
    spark: SparkSession, data: str | Inputs, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of bookings on or after `cutoff`, training on earlier bookings."""
    bookings = Inputs.of(spark, data).dated_bookings(*cancellation.BOOKING_COLUMNS)
    return cancellation.predict_cancellation_risk(bookings, cutoff).predictions


def channel_from_tracking_model(
    spark: SparkSession, data: str | Inputs, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the channel from tracking tags for bookings on unmapped pages and all bookings on or after `cutoff`."""
    inputs = Inputs.of(spark, data)
    return tracking.predict_channel_from_tags(
        inputs.webhooks(), inputs["channel_map"], cutoff
    ).predictions


def daily_bookings_forecast(
    spark: SparkSession, data: str | Inputs, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual bookings for the seven days from `start`."""
    return forecast.forecast_next_week(
        Inputs.of(spark, data).dated_bookings("account_id"), start
    ).predictions


def invitee_segments(
    spark: SparkSession, data: str | Inputs, today: date = SEGMENT_DAY
) -> DataFrame:
    """Cluster invitees into four segments by booking frequency, cancellation rate and recency as of `today`."""
    return segments.segment_people(
        Inputs.of(spark, data).dated_bookings("person", "canceled"), today
    )


def spend_response_model(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Estimate same-day and next-day bookings per unit of spend for each channel."""
    return response.fit_linear_response(ledger.read(Inputs.of(spark, data)))


def budget_reallocation(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Reallocate each account's daily budget across the mapped channels and estimate the resulting bookings."""
    inputs = Inputs.of(spark, data)
    spend = get_tracked_spend(inputs.current_spend(), inputs["channel_map"])
    return response.reallocate_budget(
        response.fit_response_curves(
            ledger.entries(inputs.dated_bookings("account_id"), spend)
        )
    )
