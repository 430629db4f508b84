"""Lag, lead and running sums per key, without putting a key's whole history into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lead, lit, when, xxhash64


def along_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag, lead and running sum columns, equivalent to a window partitioned by `keys` and ordered by `order`.

    Each mapping is keyed by output column name: `previous` and `following` give lag and lead values (null at
    the ends), and `running` sums a non-null amount through the current row. `order` must be unique within a key,
    and `period`, such as the hour, must be non-null and non-decreasing in that order.

    Windows are first evaluated per key and period. A second pass over each period's first and last rows carries
    values across boundaries, so a window partition holds either one period of a key or two rows per period.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    is_first = col("_first")
    is_last = col("_last")
    # Sorting is slow on keys with a common prefix, such as URLs, so lead with their hash.
    rows = rows.withColumn("_key_hash", xxhash64(*keys))
    keys = ["_key_hash", *keys]
    period_window = Window.partitionBy(*keys, "_period").orderBy(*order)
    # A key's boundary rows share the null partition; interior rows stay in their period's partition, unchanged.
    boundary_window = Window.partitionBy(
        *keys, when(~is_first & ~is_last, col("_period"))
    ).orderBy(*order)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)

    per_period_df = rows.withColumn("_period", period).withColumns(
        {
            "_first": lag("_period").over(period_window).isNull(),
            "_last": lead("_period").over(period_window).isNull(),
            **{
                name: lag(value).over(period_window) for name, value in previous.items()
            },
            **{
                name: lead(value).over(period_window)
                for name, value in following.items()
            },
            **{
                name: F.sum(amount).over(running_window)
                for name, amount in running.items()
            },
        }
    )
    prior_totals = {
        f"_before_{name}": F.sum(when(is_last, col(name))).over(preceding_window)
        for name in running
    }
    cross_period_df = per_period_df.withColumns(
        {
            **{
                name: when(is_first, lag(value).over(boundary_window)).otherwise(
                    col(name)
                )
                for name, value in previous.items()
            },
            **{
                name: when(is_last, lead(value).over(boundary_window)).otherwise(
                    col(name)
                )
                for name, value in following.items()
            },
            **prior_totals,
        }
    )
    result_df = cross_period_df.withColumns(
        {
            name: col(name)
            + coalesce(first(f"_before_{name}").over(running_window), lit(0))
            for name in running
        }
    )
    return result_df.drop("_key_hash", "_period", "_first", "_last", *prior_totals)
