"""Queries that stream all available bronze data into a live table and return its contents.

On a warehouse, a query resumes from its checkpoint and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookyield.sources.inputs import Inputs
from bookyield.streaming.launch import start_live_table
from bookyield.streaming.runner import AVAILABLE_NOW


def _run_available_now(
    spark: SparkSession, data: str | Inputs, live_table: str
) -> DataFrame:
    return start_live_table(Inputs.of(spark, data), live_table, AVAILABLE_NOW).read()


def stream_parsed_webhooks(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return every bronze webhook as columns, parsed once on arrival so that reports need not parse it again."""
    return _run_available_now(spark, data, "parsed_webhooks")


def stream_unique_bookings(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return bookings, flattened and deduplicated as they arrive."""
    return _run_available_now(spark, data, "unique_bookings")


def stream_daily_calls(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return call counts per meeting day and channel, updated from the webhook stream."""
    return _run_available_now(spark, data, "live_daily_calls")


def stream_cost_per_booking(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return cost per booking by channel, updated from the webhook and spend streams."""
    return _run_available_now(spark, data, "live_cost_per_booking")


def stream_booking_rate(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return booking counts per channel in six-hour windows that slide every hour."""
    return _run_available_now(spark, data, "booking_rate")


def stream_cancellation_match(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return bookings canceled within seven days, with the time to cancellation."""
    return _run_available_now(spark, data, "cancellation_matches")


def stream_invitee_sessions(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return each person's sessions of booking and cancellation activity."""
    return _run_available_now(spark, data, "invitee_sessions")


def stream_meeting_seats(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return the number of seats booked, canceled and still taken in each meeting."""
    return _run_available_now(spark, data, "meeting_seats")
