"""Command-line interface. A failed job reports its error and exits with a non-zero code."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookyield.models import queries as model_queries
from bookyield.plans import (
    adhoc,
    bronze,
    catalog_load,
    compaction,
    conversions,
    expiry,
    refresh,
    silver,
)
from bookyield.plans import queries as plan_queries
from bookyield.quality import queries as quality_queries
from bookyield.quality import schemas
from bookyield.reports import queries as report_queries
from bookyield.session import build_session
from bookyield.sinks import layout
from bookyield.sinks.csv_files import export_csv
from bookyield.sinks.existing import ExistingTable
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources import landing, manifests, web
from bookyield.sources.compacted import read_stored_webhooks
from bookyield.sources.inputs import Inputs, ParsedInputs, StoredInputs
from bookyield.streaming import queries as streaming_queries
from bookyield.streaming.ingest import ingest_webhooks
from bookyield.streaming.launch import LIVE_TABLES, start_live_table
from bookyield.streaming.runner import AVAILABLE_NOW, EVERY_MINUTE

_FEED_COLUMNS = "account_id bigint, base_url string"


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            plan_queries,
            streaming_queries,
            quality_queries,
            report_queries,
            model_queries,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix, options.format)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        export_csv(df, options.csv)
    elif options.count:
        adhoc.profile_tables({"result": df}).show()
    else:
        df.show(options.show, truncate=False)


def _await_streams(spark: SparkSession, trigger: str) -> None:
    if trigger != AVAILABLE_NOW:
        spark.streams.awaitAnyTermination()


def _stream_webhook_files(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.landing:
        return landing.stream_files(
            spark, options.landing, options.account_id, max_age=options.max_age
        )
    return Inputs(spark, options.inputs).stream("webhook_files")


def _ingest_webhooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream webhook files from a landing directory into bronze; once caught up, list any files not ingested."""
    ingest_webhooks(
        _create_warehouse(spark, options),
        _stream_webhook_files(spark, options),
        options.trigger,
        options.record_arrival,
    )
    _await_streams(spark, options.trigger)
    _check_landing(spark, options)


def _check_landing(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files of a landing folder that bronze lacks: unreadable ones, hidden ones and those still waiting."""
    _output_result(
        landing.find_uningested_files(
            options.landing, read_stored_webhooks(_create_warehouse(spark, options))
        ),
        options,
    )


def _inspect_landing(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files in a landing directory, or show their inferred schema."""
    if options.schema:
        _output_result(
            schemas.infer_schema(landing.read_files(spark, options.landing)).orderBy(
                "field_path"
            ),
            options,
        )
    else:
        _output_result(landing.list_files(spark, options.landing), options)


def _ingest_spend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the spend files listed in a feed's manifest from its directory or bucket into bronze."""
    run_df, files_df = landing.read_feed_mirror(
        spark, options.feed, options.base_url, options.account_id, options.run_at
    )
    bronze.ingest_spend(_create_warehouse(spark, options), run_df, files_df, print)


def _download_spend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download each feed's manifest and the spend files it lists into bronze."""
    feeds_df = spark.read.csv(
        options.feeds, _FEED_COLUMNS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    runs_df = web.request_manifests(feeds_df, options.run_at, tasks=options.tasks)
    files_df = web.request_files(manifests.entries(runs_df), tasks=options.tasks)
    bronze.ingest_spend(_create_warehouse(spark, options), runs_df, files_df, print)


def _retry_spend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry failed spend file downloads and list the files that are still missing."""
    warehouse = _create_warehouse(spark, options)
    bronze.retry_spend(
        warehouse, partial(web.request_files, tasks=options.tasks), options.run_at
    )
    _output_result(bronze.get_unresolved_failures(warehouse), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest pending data from a directory of input tables, then update silver and gold."""
    warehouse = _create_warehouse(spark, options)
    inputs = Inputs(spark, options.inputs)
    if options.import_history:
        refresh.bootstrap_from_history(
            warehouse, inputs["raw_webhooks"], inputs["raw_campaign_data"]
        )
    pending_inputs = (
        _stream_webhook_files(spark, options),
        inputs["spend_manifests"],
        inputs["spend_files"],
    )
    tables = refresh.refresh(
        warehouse, *pending_inputs, inputs["channel_map"], options.parsed, print
    )
    _output_result(tables.cost_per_booking, options)


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append pending data to three existing catalog tables and print the load validation results."""
    webhooks, raw_spend, spend_flat = (
        ExistingTable(spark, name)
        for name in (options.webhook_table, options.download_table, options.spend_table)
    )
    inputs = Inputs(spark, options.inputs)
    catalog_load.append_webhooks(
        webhooks,
        _stream_webhook_files(spark, options),
        options.checkpoint,
        AVAILABLE_NOW,
    )
    catalog_load.append_spend(
        raw_spend, spend_flat, inputs["spend_manifests"], inputs["spend_files"]
    )


def _export_conversions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the bookings added or canceled since the last export, for their attributed ad channels."""
    warehouse = _create_warehouse(spark, options)
    channel_map_df = Inputs(spark, options.inputs)["channel_map"]
    active_conversions_df = conversions.get_active_conversions(
        [read_stored_webhooks(warehouse)], channel_map_df
    )
    exported_df = conversions.export_changes(
        warehouse, active_conversions_df, options.to
    )
    _output_result(
        exported_df.groupBy("batch", "marketing_channel", "action").count(), options
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the contact details and form answers of long-inactive people from the bronze webhooks."""
    actions_df = expiry.expire_personal_data(
        _create_warehouse(spark, options), options.keep_from
    )
    _output_result(actions_df.groupBy("action").count(), options)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update silver and gold from the existing bronze data."""
    channel_map_df = Inputs(spark, options.inputs)["channel_map"]
    select_downloads = (
        silver.missing_downloads if options.catch_up else silver.newer_downloads
    )
    tables = refresh.rebuild(
        _create_warehouse(spark, options),
        channel_map_df,
        select_downloads,
        options.only_status,
        options.parsed,
    )
    _output_result(tables.cost_per_booking, options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a compacted copy of the bronze webhooks by arrival month, which later jobs read instead."""
    warehouse = _create_warehouse(spark, options)
    compacted = compaction.compact_webhooks(
        warehouse, warehouse.table(layout.RAW_WEBHOOKS).read()
    )
    _output_result(compaction.monthly_volume(compacted), options)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update live tables as new data arrives in bronze."""
    inputs = StoredInputs(spark, options.inputs, _create_warehouse(spark, options))
    for name in options.tables:
        start_live_table(inputs, name, options.trigger)
    _await_streams(spark, options.trigger)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the stored tables with their row and column counts."""
    tables = _create_warehouse(spark, options).stored_tables()
    if not tables:
        raise SystemExit(f"There are no tables in {options.warehouse}.")
    _output_result(adhoc.profile_tables(tables), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    _output_result(
        adhoc.run_statement(
            spark, options.statement, _create_warehouse(spark, options).stored_tables()
        ),
        options,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job, check, report or model on a directory of input tables or on a warehouse."""
    query = get_query_registry()[options.name]
    inputs = options.inputs
    if options.warehouse:
        inputs = (ParsedInputs if options.parsed else StoredInputs)(
            spark, options.inputs, _create_warehouse(spark, options)
        )
    elif options.parsed:
        raise SystemExit("--parsed needs the --warehouse that holds the parsed tables.")
    _output_result(query(spark, inputs), options)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_warehouse(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="folder that holds the tables"
    )
    parser.add_argument(
        "--prefix", default=Warehouse.prefix, help="start of the database names"
    )
    parser.add_argument(
        "--format", default=Warehouse.file_format, choices=["parquet", "orc"]
    )


def _add_inputs(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder with the input tables as <table>.parquet",
    )


def _add_landing(parser: argparse.ArgumentParser, required: bool = True) -> None:
    help_suffix = "" if required else ", read instead of the input table webhook_files"
    parser.add_argument(
        "--landing",
        required=required,
        help=f"folder in which webhook files arrive{help_suffix}",
    )
    parser.add_argument(
        "--account-id",
        type=int,
        help="advertiser of the files outside account_id=<n> subfolders",
    )
    max_age_help = "forget and ignore files this much older than the newest, such as 30d; it bounds the paths remembered"
    parser.add_argument(
        "--max-age", default=landing.UNLIMITED_FILE_AGE, help=max_age_help
    )


def _add_requests(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tasks",
        type=int,
        default=web.DEFAULT_TASKS,
        help="most tasks that download at a time",
    )


def _add_trigger(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        default=EVERY_MINUTE,
        help=f"an interval, or {AVAILABLE_NOW} to catch up and end",
    )


def _add_clock(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    parser.add_argument(
        "--run-at",
        type=_instant,
        default=now,
        help="the run's clock; a repeated one doubles nothing",
    )


def _add_result(parser: argparse.ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument("--show", type=int, default=50, help="rows to print")
    output_group.add_argument(
        "--count",
        action="store_true",
        help="print the numbers of rows and columns instead",
    )
    output_group.add_argument(
        "--csv", help="export all rows to this new folder instead"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bookyield", description="Booking webhooks and ad spend on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting as KEY=VALUE",
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    webhooks_parser = add_command(
        "ingest-webhooks",
        _ingest_webhooks,
        _add_warehouse,
        _add_landing,
        _add_trigger,
        _add_result,
    )
    webhooks_parser.add_argument(
        "--record-arrival", action="store_true", help="store each file's size and time"
    )

    inspect_parser = add_command("inspect-landing", _inspect_landing, _add_result)
    inspect_parser.add_argument(
        "--landing", required=True, help="folder in which webhook files arrive"
    )
    inspect_parser.add_argument(
        "--schema", action="store_true", help="read the files and report their fields"
    )

    check_parser = add_command(
        "check-landing", _check_landing, _add_warehouse, _add_result
    )
    check_parser.add_argument(
        "--landing", required=True, help="folder in which webhook files arrive"
    )

    spend_parser = add_command(
        "ingest-spend", _ingest_spend, _add_warehouse, _add_clock
    )
    spend_parser.add_argument(
        "--feed",
        required=True,
        help="folder or bucket with the feed's manifest and files",
    )
    spend_parser.add_argument(
        "--base-url",
        required=True,
        help="address of that folder in the manifest, ending in /",
    )
    spend_parser.add_argument(
        "--account-id",
        type=int,
        required=True,
        help="advertiser that the feed belongs to",
    )

    download_parser = add_command(
        "download-spend", _download_spend, _add_warehouse, _add_clock, _add_requests
    )
    download_parser.add_argument(
        "--feeds", required=True, help="CSV file with the header account_id,base_url"
    )
    add_command(
        "retry-spend",
        _retry_spend,
        _add_warehouse,
        _add_clock,
        _add_requests,
        _add_result,
    )

    refresh_parser = add_command(
        "refresh", _refresh, _add_warehouse, _add_inputs, _add_result
    )
    _add_landing(refresh_parser, required=False)
    refresh_parser.add_argument(
        "--parsed",
        action="store_true",
        help="keep the table parsed_webhooks and parse only new files",
    )
    refresh_parser.add_argument(
        "--import-history",
        action="store_true",
        help="start bronze from the input tables",
    )

    catalog_parser = add_command("load-catalog", _load_catalog, _add_inputs)
    _add_landing(catalog_parser, required=False)
    catalog_parser.add_argument(
        "--webhook-table",
        required=True,
        help="catalog name of the table of raw webhooks",
    )
    catalog_parser.add_argument(
        "--download-table",
        required=True,
        help="catalog name of the table of raw spend files",
    )
    catalog_parser.add_argument(
        "--spend-table", required=True, help="catalog name of the table of spend lines"
    )
    catalog_parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder that remembers which files are ingested",
    )

    export_parser = add_command(
        "export-conversions",
        _export_conversions,
        _add_warehouse,
        _add_inputs,
        _add_result,
    )
    export_parser.add_argument(
        "--to", required=True, help="folder that gets a subfolder for each batch"
    )

    expire_parser = add_command("expire", _expire, _add_warehouse, _add_result)
    expire_parser.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        required=True,
        help="first day that counts as recent",
    )

    rebuild_parser = add_command(
        "rebuild", _rebuild, _add_warehouse, _add_inputs, _add_result
    )
    rebuild_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="also add downloads older than the high-water mark",
    )
    rebuild_parser.add_argument(
        "--only-status",
        help="count only bookings with this invitee status in the cost table",
    )
    rebuild_parser.add_argument(
        "--parsed",
        action="store_true",
        help="read the table parsed_webhooks instead of JSON",
    )

    add_command("compact", _compact, _add_warehouse, _add_result)
    add_command("tables", _tables, _add_warehouse, _add_result)
    add_command("sql", _sql, _add_warehouse, _add_result).add_argument("statement")

    follow_parser = add_command(
        "follow", _follow, _add_warehouse, _add_inputs, _add_trigger
    )
    follow_parser.add_argument(
        "tables",
        nargs="+",
        choices=LIVE_TABLES,
        metavar="table",
        help=", ".join(LIVE_TABLES),
    )

    query_parser = add_command("query", _query, _add_inputs, _add_result)
    _add_warehouse(query_parser, required=False)
    query_parser.add_argument(
        "--parsed",
        action="store_true",
        help="read the warehouse's parsed tables instead of JSON",
    )
    query_parser.add_argument("name", choices=get_query_registry(), metavar="name")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in get_query_registry().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bookyield").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or build_session(settings=dict(options.conf)),
        options,
    )
