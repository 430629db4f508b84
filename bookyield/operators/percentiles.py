"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from bookyield.operators.keys import skew_safe_join

# Log-scale bins are 0.1% wide, so a group has a few thousand per order of magnitude regardless of its row count.
_BINS_PER_E_FOLD = 1000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per key with a column for each of `quantiles`, interpolated like Spark's `percentile`.

    The built-in collects all of a group's values in one task's memory. This uses a histogram to find the bins
    containing the target ranks and sorts only those. `df` is read twice, so materialize it first.
    Keys must be non-null; null values are ignored.
    """
    value = col(value_column)
    binned = df.filter(value.isNotNull()).select(
        *keys,
        value_column,
        floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_E_FOLD).alias("bin"),
    )
    ranks = {
        name: quantile * (col("group_size") - 1) for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        """Check whether the zero-based `rank` falls in the row's range [`upto` - `count`, `upto`)."""
        return (col("upto") - col("count") <= rank) & (rank < col("upto"))

    def interpolate(rank: Column) -> Column:
        lower = F.max(when(contains_rank(floor(rank)), value))
        upper = F.max(when(contains_rank(ceil(rank)), value))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumns(
            {
                "group_size": F.sum("count").over(group_window),
                "upto": F.sum("count").over(group_window.orderBy("bin")),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    contains_rank(floor(rank)) | contains_rank(ceil(rank))
                    for rank in ranks.values()
                ),
            )
        )
        .select(
            *keys, "bin", "group_size", (col("upto") - col("count")).alias("below_bin")
        )
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_column)
    return (
        skew_safe_join(binned, target_bins, [*keys, "bin"])
        .groupBy(*keys, "bin", "group_size", "below_bin", value_column)
        .count()
        .withColumn("upto", col("below_bin") + F.sum("count").over(bin_window))
        .groupBy(*keys)
        .agg(*(interpolate(rank).alias(name) for name, rank in ranks.items()))
    )
