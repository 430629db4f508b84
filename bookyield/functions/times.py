"""Date and timestamp parsing and conversion. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    substring,
    substring_index,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

# IANA zones that Spark resolves even though Java omits them from its available zone IDs.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_offset = when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid input."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, ignoring its time and offset."""
    return parse_iso_date(substring(text, 1, len("yyyy-MM-dd")))


def periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the Unix epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(periods_since_epoch(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss.SSSSSS in UTC, so that the strings sort chronologically."""
    return format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        pmod(periods_since_epoch(timestamp, 60), lit(60)),
        pmod(unix_seconds(timestamp), lit(60)),
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)),
    )


def format_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def iana_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone IDs that the session supports."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        {
            *_FIXED_OFFSET_ZONES,
            *(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/")),
        }
    )


def to_local_time(timestamp: Column, zone: Column, known_zones: list[str]) -> Column:
    """Shift `timestamp` so that `utc_date` and `utc_hour` return local time in `zone`. Unknown zones default to UTC."""
    is_known_zone = array_contains(split(lit(" ".join(known_zones)), " "), zone)
    return from_utc_timestamp(timestamp, when(is_known_zone, zone).otherwise("UTC"))
