"""Approximate audience sizes, lead time quantiles and frequent search terms, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from bookyield.functions.text import normalized
from bookyield.functions.times import format_year_month
from bookyield.operators.reuse import materialize
from bookyield.reports.bookings import lead_time_hours
from bookyield.reports.costs import ALL

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# 2^18 hashes take 2 MB; unions and intersections then have a standard error of at most 0.2% of the union.
_THETA_LG_NOM_ENTRIES = 18
# A sketch with this k takes about 100 KB; its rank error is below 0.1% with 99% confidence.
_KLL_K = 4096
# The count error is at most 3.5 / _MAX_TRACKED_TERMS of the total count.
_MAX_TRACKED_TERMS = 20_000

_MERGE_SALT_BUCKETS = 256


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a salt derived from the partition ID, as the first stage of a two-stage sketch merge.

    With low-cardinality keys, a single stage would shuffle large sketches from all tasks, possibly 100,000, to one.
    """
    return df.withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def daily_audiences(dated_bookings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the people who booked, per channel and day, mergeable over any period."""
    return (
        dated_bookings.filter(col("person").isNotNull())
        .groupBy("marketing_channel", "day")
        .agg(hll_sketch_agg("person", _HLL_LG_CONFIG_K).alias("audience"))
    )


def estimate_monthly_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct people per channel from the output of `daily_audiences`."""
    return (
        daily_sketches.withColumn(
            "month", explode(array(format_year_month(col("day")), lit(ALL)))
        )
        .groupBy("marketing_channel", "month")
        .agg(hll_sketch_estimate(hll_union_agg("audience")).alias("people"))
    )


def estimate_audience_overlap(bookings: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels using theta sketches.

    Pairs are generated from channel names only, whose cardinality is bounded by the channel map.
    """
    channel_sketches = materialize(
        _group_with_salt(
            bookings.filter(col("person").isNotNull()), "marketing_channel"
        )
        .agg(theta_sketch_agg("person", _THETA_LG_NOM_ENTRIES).alias("audience"))
        .groupBy("marketing_channel")
        .agg(theta_union_agg("audience", _THETA_LG_NOM_ENTRIES).alias("audience"))
    )
    channel_pairs = (
        channel_sketches.agg(collect_list("marketing_channel").alias("channels"))
        .select(explode("channels").alias("channel_a"), "channels")
        .select(
            "channel_a",
            explode(
                F.filter("channels", lambda channel: channel > col("channel_a"))
            ).alias("channel_b"),
        )
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        channel_pairs.join(
            channel_sketches.toDF("channel_a", "audience_a"), "channel_a"
        )
        .join(channel_sketches.toDF("channel_b", "audience_b"), "channel_b")
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("either_people"),
            intersection_size.alias("shared_people"),
        )
        .withColumn("shared_people", least("shared_people", "either_people"))
    )


def estimate_lead_time_quantiles(
    bookings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate each channel's percentiles of lead time (hours from booking to call) using KLL sketches."""
    lead_times = bookings.select(
        "marketing_channel", lead_time_hours().alias("lead")
    ).filter(col("lead").isNotNull())
    quantile_cols = {
        f"p{percentile}_hours": kll_sketch_get_quantile_double(
            "leads", lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return (
        _group_with_salt(lead_times, "marketing_channel")
        .agg(kll_sketch_agg_double("lead", _KLL_K).alias("leads"))
        .groupBy("marketing_channel")
        .agg(kll_merge_agg_double("leads", _KLL_K).alias("leads"))
        .withColumns({"bookings": kll_sketch_get_n_double("leads"), **quantile_cols})
        .drop("leads")
    )


def estimate_frequent_terms(bookings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which `utm_term` values account for at least `min_share` of the bookings that have a term.

    The long tail is never shuffled. To avoid false negatives, terms within the sketch's error bound of the
    threshold are also returned.
    """
    threshold = min_share - 3.5 / _MAX_TRACKED_TERMS
    if threshold * _MAX_TRACKED_TERMS < 1:
        raise ValueError(
            f"A share of {min_share} is below what the sketch can tell apart."
        )
    terms = bookings.select(normalized(col("utm_term")).alias("term")).filter(
        col("term").isNotNull()
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(_MAX_TRACKED_TERMS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_TERMS)
    )
    top_terms = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(1 / threshold))
    )
    return (
        _group_with_salt(terms)
        .agg(partial_sketch.alias("sketch"), count("*").alias("with_term"))
        # Group by a constant: a global aggregation would also merge on empty partitions, where Spark's sketch fails.
        .groupBy(lit(ALL))
        .agg(top_terms.alias("top"), F.sum("with_term").alias("with_term"))
        .select("with_term", inline("top").alias("utm_term", "bookings"))
        .filter(col("bookings") >= threshold * col("with_term"))
        .drop("with_term")
    )
