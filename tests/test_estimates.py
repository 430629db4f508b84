"""Tests that sketch estimates match the exact results within their documented error bounds."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from bookyield.definitions import with_parsed_input_ctes
from bookyield.reports import estimates, queries
from tests.comparison import rows_of, run_sql


@pytest.fixture(params=["awkward_tables", "large_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, select_sql: str) -> list[tuple]:
    return rows_of(run_sql(data_dir, with_parsed_input_ctes(select_sql)))


def test_monthly_and_total_unique_invitees_within_error_bounds(spark, data_dir):
    exact_counts = query_exact_rows(
        data_dir,
        """SELECT marketing_channel, month, count(DISTINCT person)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS month FROM dated_bookings)
        WHERE person IS NOT NULL GROUP BY ALL""",
    )
    for estimated, exact in zip(
        rows_of(queries.approx_unique_invitees(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert abs(estimated[2] - exact[2]) <= max(2, 0.05 * exact[2])


def assert_overlap_estimates(
    estimated_rows: list[tuple], audiences: dict[str, set]
) -> None:
    assert [row[:2] for row in estimated_rows] == list(
        combinations(sorted(audiences), 2)
    )
    for left, right, estimated_union, estimated_intersection in estimated_rows:
        exact_union = len(audiences[left] | audiences[right])
        assert abs(estimated_union - exact_union) <= max(2, 0.03 * exact_union)
        assert abs(
            estimated_intersection - len(audiences[left] & audiences[right])
        ) <= max(2, 0.01 * exact_union)
        assert 0 <= estimated_intersection <= estimated_union


def test_pairwise_channel_overlap_within_error_bounds(spark, data_dir):
    audience_sql = "SELECT marketing_channel, list(person) FROM unique_bookings WHERE person IS NOT NULL GROUP BY 1"
    audiences = {
        channel: set(invitees)
        for channel, invitees in query_exact_rows(data_dir, audience_sql)
    }
    assert_overlap_estimates(
        rows_of(queries.approx_channel_overlap(spark, data_dir)), audiences
    )


def test_overlap_when_audiences_exceed_sketch_capacity(spark):
    id_ranges = {
        "a": (0, 900_000),
        "b": (600_000, 1_500_000),
        "c": (1_499_000, 1_500_010),
    }
    channels = array(
        *(
            when(col("id").between(low, high - 1), channel)
            for channel, (low, high) in id_ranges.items()
        )
    )
    bookings_df = spark.range(1_500_010).select(
        col("id").cast("string").alias("person"),
        explode(array_compact(channels)).alias("marketing_channel"),
    )
    audiences = {
        channel: set(range(*id_range)) for channel, id_range in id_ranges.items()
    }
    assert_overlap_estimates(
        rows_of(estimates.estimate_audience_overlap(bookings_df)), audiences
    )


def test_lead_time_quantiles_within_error_bounds(spark, data_dir):
    lead_times = query_exact_rows(
        data_dir,
        """SELECT marketing_channel, list_sort(list((epoch_us(start_at) - epoch_us(created_at)) / 3.6e9))
        FROM dated_bookings WHERE start_at IS NOT NULL GROUP BY 1""",
    )
    estimated_rows = rows_of(queries.approx_lead_time_quantiles(spark, data_dir))
    for (channel, booking_count, *quantiles), (expected_channel, hours) in zip(
        estimated_rows, lead_times, strict=True
    ):
        assert (channel, booking_count) == (expected_channel, len(hours))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * booking_count))
            max_rank = min(
                booking_count, math.ceil((probability + 0.005) * booking_count)
            )
            assert (
                hours[min_rank - 1] - 0.001 <= quantile <= hours[max_rank - 1] + 0.001
            )


def test_lead_time_quantiles_when_input_exceeds_sketch_capacity(spark):
    bookings_df = spark.range(1_000_000).select(
        lit("search").alias("marketing_channel"),
        timestamp_seconds(lit(0)).alias("created_at"),
        timestamp_seconds(col("id") * 3600).alias("start_at"),
    )
    [(_, count, *quantiles)] = rows_of(
        estimates.estimate_lead_time_quantiles(bookings_df)
    )
    assert count == 1_000_000
    assert quantiles == pytest.approx([500_000, 900_000, 990_000], abs=0.005 * count)


def assert_frequency_estimates(
    estimated_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for term, estimate in estimated_counts.items():
        assert exact_counts[term] >= 0.004 * total
        assert abs(estimate - exact_counts[term]) <= max(1, 0.001 * total)


def test_frequent_terms_within_error_bounds(spark, data_dir):
    exact_counts = query_exact_rows(
        data_dir,
        """SELECT lower(trim(tracking ->> 'utm_term')) AS term, count(*)
        FROM unique_bookings WHERE term <> '' GROUP BY 1""",
    )
    assert_frequency_estimates(
        dict(rows_of(queries.approx_frequent_terms(spark, data_dir))),
        dict(exact_counts),
    )


def test_frequent_terms_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    term = (
        when(bucket < 300, "hot")
        .when(bucket < 305, "just enough")
        .when(bucket < 308, "too rare")
    )
    bookings_df = spark.range(600_000).select(
        coalesce(term, col("id").cast("string")).alias("utm_term")
    )
    estimated_counts = dict(rows_of(estimates.estimate_frequent_terms(bookings_df)))
    assert set(estimated_counts) == {"hot", "just enough"}
    assert_frequency_estimates(
        estimated_counts, dict(rows_of(bookings_df.groupBy("utm_term").count()))
    )
