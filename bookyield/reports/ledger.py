"""A combined ledger of bookings and spend, shared by the cost reports and the spend models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bookyield.functions.money import total
from bookyield.sources.inputs import Inputs

# The columns that identify one daily time series.
SERIES_KEY = ["account_id", "marketing_channel"]


def entries(
    dated_bookings: DataFrame, spend: DataFrame, *booking_columns: str
) -> DataFrame:
    """Return one row per booking and per spend record, with `SERIES_KEY`, `day`, `bookings` (1 or 0) and `spend`.

    Aggregating this union takes one shuffle of partial sums, whereas joining two aggregates would take three.
    """
    booking_entries = dated_bookings.select(
        *SERIES_KEY, "day", lit(1).alias("bookings"), *booking_columns
    )
    spend_entries = spend.select(
        *SERIES_KEY, col("spend_date").alias("day"), lit(0).alias("bookings"), "spend"
    )
    return booking_entries.unionByName(spend_entries, allowMissingColumns=True)


def read(inputs: Inputs, *booking_columns: str) -> DataFrame:
    """Build the ledger `entries` from the input tables."""
    return entries(
        inputs.dated_bookings("account_id", *booking_columns),
        inputs.current_spend(),
        *booking_columns,
    )


def aggregate_totals(ledger: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Sum bookings and spend by `group_cols`; spend is null for groups with no spend records."""
    return ledger.groupBy(*group_cols).agg(
        F.sum("bookings").alias("bookings"), total("spend").alias("spend")
    )


def day_with_spend() -> Column:
    """Return `day` if the row's spend is not null, otherwise null."""
    return when(col("spend").isNotNull(), col("day"))


def day_with_bookings() -> Column:
    """Return `day` if the row has bookings, otherwise null."""
    return when(col("bookings") > 0, col("day"))
