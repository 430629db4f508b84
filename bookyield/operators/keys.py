"""Grouping and joining on long or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from bookyield.operators.reuse import materialize, compute_aggregates

# Maximum measured size of a key set or lookup table that is still broadcast.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_BYTES_PER_HASH_ENTRY = 64
_KEY_HASH_COLUMN = "_key_hash"


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(_KEY_HASH_COLUMN, xxhash64(*keys))


def group_by_hashed_keys(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by keys with a common prefix, such as URIs. Callers should drop the extra hash column.

    String aggregates are sort-based, and Spark's sort is fast only when the first eight bytes of the keys
    differ. URIs share a prefix, so the key hash is used as the leading grouping column.
    """
    return _with_key_hash(rows, keys).groupBy(_KEY_HASH_COLUMN, *keys)


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, combining duplicates before the shuffle. The key must determine all other columns."""
    return (
        _with_key_hash(rows, keys)
        .dropDuplicates([_KEY_HASH_COLUMN, *keys])
        .drop(_KEY_HASH_COLUMN)
    )


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `table` with one row per key, spreading hot keys in `rows` across tasks.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself and
    no downstream operator reuses that partitioning. A `table` just aggregated by `keys` violates the first
    condition, and a later grouping by `keys` the second. Adding the key hash to the join keys satisfies both.
    """
    return (
        _with_key_hash(rows, keys)
        .join(_with_key_hash(table, keys), [_KEY_HASH_COLUMN, *keys], how)
        .drop(_KEY_HASH_COLUMN)
    )


def null_safe_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner `skew_safe_join` in which null keys match each other, as they do in `groupBy`."""
    key_struct = struct(*keys)
    return skew_safe_join(
        rows.withColumn("_key", key_struct),
        table.withColumn("_key", key_struct).drop(*keys),
        ["_key"],
    ).drop("_key")


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join to an aggregate whose size Spark cannot estimate: broadcast it if it fits, else use `skew_safe_join`."""
    table = materialize(table)
    size_bytes = (
        compute_aggregates(
            table,
            size=F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_HASH_ENTRY),
        )["size"]
        or 0
    )
    return (
        rows.join(broadcast(table), list(keys), how)
        if size_bytes <= broadcast_limit
        else skew_safe_join(rows, table, keys, how)
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Semi-join `rows` on all columns of `keys_df`. `keys_df` is read twice, so materialize it first.

    Incremental jobs usually need only a few keys from a large table, but Spark would start shuffling the table
    before it knows that. The keys are therefore measured first: within `broadcast_limit` they are broadcast and
    the table is filtered without a shuffle; otherwise both sides are shuffled.
    """
    keys = keys_df.columns
    key_bytes = octet_length(concat_ws("", *(col(key).cast("string") for key in keys)))
    size_bytes = (
        compute_aggregates(keys_df, size=F.sum(key_bytes + _BYTES_PER_HASH_ENTRY))[
            "size"
        ]
        or 0
    )
    if size_bytes <= broadcast_limit:
        return rows.join(broadcast(keys_df), keys, "left_semi").select(*rows.columns)
    return skew_safe_join(rows, keys_df.distinct(), keys, "left_semi").select(
        *rows.columns
    )


def count_differences(
    left: DataFrame, right: DataFrame, count_column: str | None = None
) -> int:
    """Count the distinct rows whose number of occurrences differs between two DataFrames with the same columns.

    If `left` is pre-aggregated, `count_column` names its extra column of row counts.
    """
    weighted_left = (
        left.withColumnRenamed(count_column, "_side")
        if count_column
        else left.withColumn("_side", lit(1))
    )
    combined = weighted_left.unionByName(right.withColumn("_side", lit(-1)))
    return (
        combined.groupBy(*right.columns)
        .agg(F.sum("_side").alias("_surplus"))
        .filter(col("_surplus") != 0)
        .count()
    )
