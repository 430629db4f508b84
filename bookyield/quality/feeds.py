"""Change detection for the spend feeds, so that only new and modified files need loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    inline,
    length,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from bookyield.functions.times import SECONDS_PER_HOUR, periods_since_epoch
from bookyield.operators.keys import group_by_hashed_keys
from bookyield.operators.timeline import along_timeline
from bookyield.sources import manifests


def _digest(col_name: str) -> Column:
    """Return a SHA-256 digest of the column, so that documents can be compared without shuffling their content."""
    return unhex(sha2(col_name, 256)).alias("digest")


def find_changed_files(responses: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Return the loadable feed files that are missing from bronze or differ from their latest bronze version."""
    current = (
        manifests.classify_responses(responses)
        .filter(manifests.is_loaded())
        .select(
            "file_url",
            _digest("content"),
            length("content").cast("bigint").alias("content_length"),
        )
    )
    versions = raw_spend.select(
        "file_url", struct("download_timestamp", _digest("raw_json")).alias("copy")
    )
    latest = group_by_hashed_keys(versions, "file_url").agg(F.max("copy").alias("copy"))
    return (
        current.join(latest, "file_url", "left")
        .filter(~col("digest").eqNullSafe(col("copy.digest")))
        .select(
            "file_url",
            when(col("copy").isNull(), "new").otherwise("changed").alias("change"),
            col("copy.download_timestamp").alias("last_download_timestamp"),
            "content_length",
        )
    )


def manifest_changes(runs: DataFrame) -> DataFrame:
    """Return the files added, removed or updated in each manifest since its feed's previous valid manifest."""

    def tag_entries(files_col: str, is_new: bool) -> Column:
        return transform(
            files_col, lambda entry: entry.withField("is_new", lit(is_new))
        )

    valid_manifests = (
        manifests.with_manifest(runs)
        .select("base_url", "run_at", "run_id", "manifest.files")
        .filter(col("files").isNotNull())
    )
    with_previous = along_timeline(
        valid_manifests,
        ["base_url"],
        ["run_at", "run_id"],
        periods_since_epoch(col("run_at"), SECONDS_PER_HOUR),
        previous={"previous_run_id": col("run_id"), "old_files": col("files")},
    )
    is_new = col("is_new")
    last_modified = col("last_modified")
    change_type = (
        when(bool_and(is_new), "added")
        .when(bool_and(~is_new), "removed")
        .when(
            F.max(when(is_new, last_modified)) != F.max(when(~is_new, last_modified)),
            "updated",
        )
    )
    # A feed's first manifest has null `old_files`, so the concatenation is null and produces no rows.
    all_entries = concat(
        tag_entries("old_files", is_new=False), tag_entries("files", is_new=True)
    )
    return (
        with_previous.select("run_id", "previous_run_id", inline(all_entries))
        .filter(col("name").isNotNull())
        .groupBy("run_id", "name", "previous_run_id")
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
