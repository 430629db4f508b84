"""Daily time series with at most one row per key and `day`. Partitions stay small, so plain windows are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)


def day_range_window(
    keys: Sequence[str], start_offset: int, end_offset: int, day: str = "day"
) -> WindowSpec:
    """Return a per-key range window from `start_offset` to `end_offset` calendar days relative to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(day))
        .rangeBetween(start_offset, end_offset)
    )


def fill_missing_days(
    series: DataFrame, keys: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Insert rows for missing days between the first and last day of each series.

    Inserted rows have 0 in the `zero` columns; other columns are forward-filled.
    """
    next_day = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    is_original = col("_offset") == 0
    return (
        series.withColumn("_gap", coalesce(datediff(next_day, "day") - 1, lit(0)))
        .withColumn("_offset", explode(sequence(lit(0), "_gap")))
        .withColumns({name: when(is_original, col(name)).otherwise(0) for name in zero})
        .withColumn("day", date_add("day", "_offset"))
        .drop("_gap", "_offset")
    )
