"""Tests for the timestamp, text and money column functions."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql.functions import col, lit

from bookyield.functions import text, times
from bookyield.functions.money import total
from tests.comparison import rows_of


def assert_expression_results(spark, expression, expected: dict):
    input_df = spark.createDataFrame(pa.table({"given": list(expected)}))
    assert dict(rows_of(input_df.select("given", expression(col("given"))))) == expected


def test_timestamp_parsing_applies_offsets_and_defaults_to_utc(spark):
    valid_cases = {
        "2025-06-01T02:30:00Z": datetime(2025, 6, 1, 2, 30),
        "2025-06-01T23:30:00.5-07:00": datetime(2025, 6, 2, 6, 30, 0, 500_000),
        "2025-06-01T02:30:00.123456789+0545": datetime(2025, 5, 31, 20, 45, 0, 123_456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    malformed_timestamps = [
        "2025-02-30T00:00:00Z",
        "2025-06-01",
        "2025-06-01 10:00:00",
        "2025-06-01T02:30:00Z\n",
    ]
    invalid_inputs = [*malformed_timestamps, "now", "", None]
    assert_expression_results(
        spark, times.instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_leading_date_parses_prefix_without_timezone_conversion(spark):
    valid_inputs = [
        "2025-06-01T02:30:00.000000Z",
        "2025-06-01T23:30:00-07:00",
        "2025-06-01 10:00:00",
        "2025-06-01",
    ]
    invalid_inputs = [
        "2025-06",
        "2025-6-1",
        " 2025-06-01",
        "2025-06-31T00:00:00Z",
        "nope",
        None,
    ]
    assert_expression_results(
        spark,
        times.leading_date,
        dict.fromkeys(valid_inputs, date(2025, 6, 1)) | dict.fromkeys(invalid_inputs),
    )


def test_utc_formatting_handles_session_timezone_dst_gap(spark):
    expected = {
        "2025-03-09T02:30:05Z": "2025-03-09T02:30:05.000000",
        "2025-01-01T00:30:00.000042+01:00": "2024-12-31T23:30:00.000042",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.500000",
    }
    assert_expression_results(
        spark,
        lambda column: times.format_utc_timestamp(times.instant(column)),
        expected,
    )


def test_local_time_applies_dst_and_defaults_to_utc_for_unknown_zones(spark):
    timestamp = times.instant(lit("2025-07-01T12:00:00Z"))
    unknown_zone_cases = dict.fromkeys(["PST", "+05:00", "Local time", None], 12)
    expected = {
        "America/New_York": 8,
        "Asia/Kathmandu": 17,
        "EST": 7,
        **unknown_zone_cases,
    }
    assert_expression_results(
        spark,
        lambda zone: times.utc_hour(
            times.to_local_time(timestamp, zone, times.iana_zones(spark))
        ),
        expected,
    )


def test_normalizes_text_and_phone_numbers(spark):
    assert_expression_results(
        spark, text.normalized, {" Ab C ": "ab c", "\tÉ": "\té", "  ": None, None: None}
    )
    assert_expression_results(
        spark,
        text.phone_digits,
        {"+999 (555) 01-23": "9995550123", "123456": None, "1" * 16: None},
    )


def test_totals_are_exact_in_any_order_and_handle_extreme_magnitudes(spark):
    amounts = {
        "cents": [0.1, 0.2, -0.3, 1e12, 0.01, -1e12],
        "huge": [1e30, 1.0],
        "huge together": [9e12, 9e12],
        "cents beside huge": [4e15, 0.01, 4e15, 0.02, -4e15, -4e15, 2.0**-70],
        "tiny": [2.0**-40, 2.0**-40, None],
        "unknown": [None],
    }
    expected = [
        ("cents", 0.01),
        ("huge", 1e30),
        ("huge together", 1.8e13),
        ("tiny", 2.0**-39),
        ("unknown", None),
    ]
    expected.append(("cents beside huge", 0.03))
    input_table = pa.Table.from_pylist(
        [{"key": key, "amount": amount} for key in amounts for amount in amounts[key]]
    )
    for num_partitions in (1, 5):
        totals_df = (
            spark.createDataFrame(input_table)
            .repartition(num_partitions)
            .groupBy("key")
            .agg(total("amount"))
        )
        assert rows_of(totals_df) == rows_of(expected)
