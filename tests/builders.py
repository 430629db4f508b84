"""Builders for small input tables. All people, addresses and amounts are synthetic test data."""

from __future__ import annotations

import json
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bookyield.sources.inputs import SCHEMAS
from bookyield.sources.webhooks import CREATED

CHANNEL_MAP = [
    {"event_type_uri": f"page/{channel}", "marketing_campaign": channel}
    for channel in ("search", "social", "video", "referral", "other")
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def document(
    uri: str | None,
    event: str = CREATED,
    at: str | None = "2025-03-01T10:00:00Z",
    channel: str = "search",
    start: str | None = "2025-03-05T09:00:00Z",
    **payload,
) -> str:
    """Build the JSON body of a webhook."""
    meeting = {"uri": "meeting/1", "event_type": f"page/{channel}", "start_time": start}
    payload = {"uri": uri, "scheduled_event": meeting, **payload}
    return json.dumps({"created_at": at, "event": event, "payload": payload})


def make_webhook_rows(*bodies: str, prefix: str = "file") -> list[dict]:
    """Build one bronze row per webhook body, with sequentially numbered file names."""
    return [
        {"source_file": f"{prefix}-{i:05d}.json", "raw_json": body, "account_id": 1}
        for i, body in enumerate(bodies)
    ]


def make_spend_line(
    spend, day: str = "2025-03-01", channel: str | None = "search"
) -> dict:
    """Build one line item of a spend document."""
    return {"date": day, "channel": channel, "spend": spend}


def download(
    file_name: str, timestamp: str, content: list | str, account_id: int = 1
) -> dict:
    """Build a bronze spend row."""
    raw_json = content if isinstance(content, str) else json.dumps(content)
    return {
        "file_url": f"feed/{account_id}/{file_name}",
        "raw_json": raw_json,
        "source_file": file_name,
        "file_size_bytes": len(raw_json),
        "download_timestamp": timestamp,
        "is_fallback_generated": False,
        "load_date": date(2025, 3, 2),
        "account_id": account_id,
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing values with null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are empty, except for the channel map."""
    for table_name in SCHEMAS:
        add_rows(
            data_dir,
            table_name,
            tables.get(table_name, CHANNEL_MAP if table_name == "channel_map" else []),
        )
    return str(data_dir)


def make_ledger(
    spark: SparkSession, series: dict[tuple[int, str], list[tuple[int, float | None]]]
) -> DataFrame:
    """Build a ledger DataFrame from a daily (bookings, spend) series for each (account, channel)."""
    rows = [
        {
            "account_id": account_id,
            "marketing_channel": channel,
            "day": date(2025, 1, 1) + timedelta(days=day_offset),
            "bookings": bookings,
            "spend": spend,
        }
        for (account_id, channel), daily_values in series.items()
        for day_offset, (bookings, spend) in enumerate(daily_values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
