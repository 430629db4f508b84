"""Query inputs and outputs, backed by a directory of input tables or a warehouse's bronze layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bookyield.session import apply_recommended_settings
from bookyield.sinks import layout
from bookyield.sinks.tables import STREAM_OPTIONS, MissingTableError
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources import bookings, spend
from bookyield.sources.compacted import read_stored_webhooks

SCHEMAS = {
    "raw_webhooks": (
        "source_file string, raw_json string, file_size_bytes bigint, s3_last_modified string, "
        "account_id bigint"
    ),
    "webhook_files": "file_name string, content string, last_modified timestamp, account_id bigint",
    "channel_map": "event_type_uri string, marketing_campaign string",
    "raw_campaign_data": (
        "file_url string, raw_json string, source_file string, file_size_bytes bigint, "
        "download_timestamp string, is_fallback_generated boolean, load_date date, account_id bigint"
    ),
    "spend_manifests": (
        "run_id bigint, account_id bigint, base_url string, run_at timestamp, http_status int, "
        "manifest_json string"
    ),
    "spend_files": "file_url string, http_status int, content string",
    # Feed responses to requests retried after the last run.
    "spend_files_later": "file_url string, http_status int, content string",
}

_BRONZE_SPECS = {spec.name: spec for spec in (layout.RAW_WEBHOOKS, layout.RAW_SPEND)}


@dataclass(frozen=True)
class Inputs:
    """An input directory with one `<table>.parquet` file or subdirectory for each table in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    @staticmethod
    def of(spark: SparkSession, source: str | Inputs) -> Inputs:
        """Resolve a directory path or existing instance to `Inputs` and apply the recommended session settings."""
        apply_recommended_settings(spark)
        return source if isinstance(source, Inputs) else Inputs(spark, source)

    def __getitem__(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[table]).parquet(
                f"{self.folder}/{table}.parquet"
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(
                    f"Table {table} does not exist in {self.folder}."
                ) from error
            raise

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and new files."""
        # A streaming source path must be a directory or glob; the braces form a glob that also matches a single file.
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(**STREAM_OPTIONS)
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def output(self) -> Warehouse:
        """Return a new scratch warehouse under the checkpoint directory for the query's output tables."""
        return Warehouse.scratch(self.spark)

    def webhooks(self) -> DataFrame:
        """Return the bronze webhook rows, for jobs that need the parsed fields but not the raw JSON."""
        return self["raw_webhooks"]

    def downloads(self) -> DataFrame:
        """Return the bronze spend rows, for jobs that need the line items but not the raw JSON."""
        return self["raw_campaign_data"]

    def bookings(self, *column_names: str) -> DataFrame:
        """Return one row per booking on a mapped booking page, with the requested columns."""
        return bookings.bookings(self.webhooks(), self["channel_map"], *column_names)

    def dated_bookings(self, *column_names: str) -> DataFrame:
        """Return the bookings with a valid `created_at`, including `day` and the requested columns."""
        return bookings.dated_bookings(
            self.webhooks(), self["channel_map"], *column_names
        )

    def current_spend(self) -> DataFrame:
        """Return the valid line items from the latest usable download of each spend file."""
        return spend.current_spend(self.downloads())


@dataclass(frozen=True)
class StoredInputs(Inputs):
    """Inputs that use a warehouse for bronze tables and output. Other tables are read from the input directory."""

    warehouse: Warehouse

    def __getitem__(self, table: str) -> DataFrame:
        if table == layout.RAW_WEBHOOKS.name:
            return read_stored_webhooks(self.warehouse)
        return (
            self.warehouse.table(_BRONZE_SPECS[table]).read()
            if table in _BRONZE_SPECS
            else super().__getitem__(table)
        )

    def stream(self, table: str) -> DataFrame:
        return (
            self.warehouse.table(_BRONZE_SPECS[table]).stream()
            if table in _BRONZE_SPECS
            else super().stream(table)
        )

    def output(self) -> Warehouse:
        return self.warehouse


class ParsedInputs(StoredInputs):
    """Inputs backed by the warehouse's parsed tables, so reports can prune columns and skip JSON parsing.

    Data freshness depends on the streaming jobs that write those tables.
    """

    def webhooks(self) -> DataFrame:
        return self.warehouse.table(layout.PARSED_WEBHOOKS).read()

    def downloads(self) -> DataFrame:
        return self.warehouse.table(layout.PARSED_DOWNLOADS).read()
