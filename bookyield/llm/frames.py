"""DataFrame helpers for text datasets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from bookyield.operators.reuse import materialize
from bookyield.session import use_default_settings

_SAMPLING_BUCKETS = 1 << 53


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up the shuffle files used to compute it."""
    with use_default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # A DataFrame captures this setting at creation, so create a new one.
        return materialize(df.select("*"))


def text_or_empty(name: str = "text") -> Column:
    """Return a column as text, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df` or any `reserved` name."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


def sample_texts(
    df: DataFrame, max_bytes: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Return a checkpointed random sample of distinct, non-empty, untruncated texts totalling at most `max_bytes`.

    The budget is split equally among the non-null values of `strata`, which must have low cardinality (e.g.
    language). Texts larger than half a stratum's budget are excluded. Sampling is based on the text's hash, so it
    is independent of row order and partitioning.
    """
    size = octet_length("text")
    bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    candidates = (
        df.withColumn("text", text_or_empty())
        .filter(size > 0)
        .dropna(subset=["text", *strata])
    )
    candidates = candidates.withColumns(
        {"_stratum": xxhash64(lit(0), *strata), "_draw": bucket, "_size": size}
    )
    totals = (
        candidates.select("_stratum", "_draw", "_size")
        .distinct()
        .groupBy("_stratum")
        .sum("_size")
        .collect()
    )
    stratum_budget = max_bytes // max(len(totals), 1)
    map_literals = (
        lit(value).cast("bigint") for pair in totals or [(0, 1)] for value in pair
    )
    stratum_bytes = create_map(*map_literals)[col("_stratum")]

    # Downsample to about twice the stratum budget first, to bound the amount of text shuffled.
    prefilter = (
        col("_draw") / _SAMPLING_BUCKETS < 2 * stratum_budget / stratum_bytes
    ) & (col("_size") <= stratum_budget // 2)
    downsampled = checkpoint_and_cleanup(
        candidates.filter(prefilter).dropDuplicates(["_stratum", "_draw"])
    )
    # Enforce the exact budget by sorting only the keys and sizes, without the text.
    cumulative_bytes = F.sum("_size").over(
        Window.partitionBy("_stratum").orderBy("_draw")
    )
    selected_keys = downsampled.select(
        "_stratum", "_draw", cumulative_bytes.alias("_used")
    ).filter(col("_used") <= stratum_budget)
    return checkpoint_and_cleanup(
        downsampled.join(selected_keys, ["_stratum", "_draw"], "left_semi").select(
            *df.columns
        )
    )
