"""Parse spend documents into line items of date, channel and amount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    exists,
    explode,
    max_by,
    size,
    struct,
    substring,
    when,
)

from bookyield.functions.parsing import pushdown_barrier, parse_list
from bookyield.functions.text import normalized
from bookyield.functions.times import parse_iso_date
from bookyield.operators.keys import deduplicate_by_key, group_by_hashed_keys
from bookyield.operators.timeline import along_timeline

# Composite key that identifies a single download of a file.
DOWNLOAD_KEY = ["file_url", "download_timestamp"]

# Schema of one line item in a spend document.
_LINE_SCHEMA = "struct<date:string,channel:string,spend:double>"


def with_lines(downloads: DataFrame) -> DataFrame:
    """Parse `raw_json` into `lines`, an array of (date, channel, spend), unless the column already exists.

    Date and channel stay raw strings, and the amount is null unless it is a JSON number. Non-object elements
    are null, as is the whole array if the document cannot be parsed. Supports streaming DataFrames.
    """
    if "lines" in downloads.columns:
        return downloads
    return downloads.withColumn(
        "lines", pushdown_barrier(parse_list(col("raw_json"), _LINE_SCHEMA))
    )


def document_error_reason() -> Column:
    """Return the reason a row of `with_lines` has no lines, or null if it has any."""
    return when(col("lines").isNull(), "unreadable").when(size("lines") == 0, "empty")


def line_fault(line: Column) -> Column:
    """Return the reason a line is invalid, or null if it has a valid date, a channel and a numeric amount."""
    return (
        when(line.isNull(), "not_object")
        .when(parse_iso_date(line["date"]).isNull(), "bad_date")
        .when(line["channel"].isNull(), "no_channel")
        .when(line["spend"].isNull(), "bad_spend")
    )


def filter_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that have at least one valid line, with their account and `lines`. Duplicates are kept."""
    has_valid_line = exists("lines", lambda line: line_fault(line).isNull())
    return (
        with_lines(downloads)
        .select(*DOWNLOAD_KEY, "account_id", "lines")
        .filter(has_valid_line)
    )


def get_latest_downloads(valid_downloads: DataFrame) -> DataFrame:
    """Return each file's latest row from `filter_valid_downloads`; lines stay nested to allow partial aggregation."""
    latest = max_by(
        struct("download_timestamp", "account_id", "lines"), "download_timestamp"
    )
    return (
        group_by_hashed_keys(valid_downloads, "file_url")
        .agg(latest.alias("newest"))
        .select("file_url", "newest.*")
    )


def build_download_history(
    valid_downloads: DataFrame,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate `filter_valid_downloads` rows and add the `previous` (lag) and `following` (lead) values per file."""
    hour = substring("download_timestamp", 1, len("yyyy-MM-ddTHH"))
    deduplicated = deduplicate_by_key(valid_downloads, DOWNLOAD_KEY)
    return along_timeline(
        deduplicated,
        ["file_url"],
        ["download_timestamp"],
        hour,
        previous=previous,
        following=following,
    )


def explode_valid_lines(df: DataFrame) -> DataFrame:
    """Explode `lines` into one row per valid line, with `spend_date`, `marketing_channel` and `spend`."""
    line = col("line")
    columns = {
        "spend_date": line["date"].try_cast("date"),
        "marketing_channel": line["channel"],
        "spend": line["spend"],
    }
    return (
        df.withColumn("line", explode("lines"))
        .filter(line_fault(line).isNull())
        .withColumns(columns)
        .drop("lines", "line")
    )


def current_spend(downloads: DataFrame) -> DataFrame:
    """Return the current spend: the valid lines of each file's latest valid download."""
    return explode_valid_lines(get_latest_downloads(filter_valid_downloads(downloads)))


def with_likely_channel(spend: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add `likely_channel`: the mapped channel matching `marketing_channel` exactly, or else ignoring case and spaces."""
    raw_channel = col("marketing_channel")
    mapped_channel = col("marketing_campaign")
    lookup = channel_map.groupBy(normalized(mapped_channel).alias("spelling")).agg(
        collect_set(mapped_channel).alias("names")
    )
    likely_channel = when(array_contains("names", raw_channel), raw_channel).otherwise(
        array_min("names")
    )
    joined = spend.join(lookup, normalized(raw_channel) == col("spelling"), "left")
    return joined.select(*spend.columns, likely_channel.alias("likely_channel"))


def get_tracked_spend(spend: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return the spend on mapped channels, whose bookings can be attributed, with canonical channel names."""
    tracked = with_likely_channel(spend, channel_map).filter(
        col("likely_channel").isNotNull()
    )
    return tracked.drop("marketing_channel").withColumnRenamed(
        "likely_channel", "marketing_channel"
    )
