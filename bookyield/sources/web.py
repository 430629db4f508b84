"""HTTP requests to the spend feeds, sent concurrently from the executors.

Responses match the schemas of the input tables `spend_manifests` and `spend_files`, so every job can run on either.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pandas_udf

from bookyield.operators.reuse import materialize
from bookyield.session import expected_cores
from bookyield.sources import manifests

# Returns the HTTP status and response body for a URL. Pass your own to add credentials or retries.
HttpGet = Callable[[str], tuple[int | None, str | None]]

NO_RESPONSE = (None, None)

# Together these cap concurrent requests to the feeds, regardless of cluster size.
DEFAULT_TASKS = 32
_REQUESTS_PER_TASK = 16

_TIMEOUT_SECONDS = 30


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request without raising. Manifests are untrusted, so schemes like `file:` return `NO_RESPONSE`."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return NO_RESPONSE
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError, LookupError):
        return NO_RESPONSE


def _fetch_responses(
    rows: DataFrame, url: Column, get: HttpGet, tasks: int
) -> DataFrame:
    """Add `http_status` and `content`, materialized eagerly so later steps cannot refetch and get different results."""

    @pandas_udf("http_status int, content string")
    def fetch_urls(urls: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            return pd.DataFrame(
                list(pool.map(get, urls)),
                columns=["http_status", "content"],
                dtype=object,
            )

    # The URL list is tiny, so without repartitioning Spark would run all the requests in one task.
    partitioned = rows.repartition(min(tasks, expected_cores(rows.sparkSession)), url)
    return materialize(
        partitioned.withColumn("answer", fetch_urls.asNondeterministic()(url)).select(
            *rows.columns, "answer.*"
        )
    )


def request_manifests(
    feeds: DataFrame,
    run_at: datetime,
    get: HttpGet = http_get,
    tasks: int = DEFAULT_TASKS,
) -> DataFrame:
    """Start an ingest run for each feed (account_id, base_url) by asking for its manifest."""
    runs = manifests.create_runs(
        feeds.select("account_id", "base_url").distinct(), run_at
    )
    responses = _fetch_responses(
        runs, concat("base_url", lit(manifests.MANIFEST_NAME)), get, tasks
    )
    return responses.withColumnRenamed("content", "manifest_json")


def request_files(
    entries: DataFrame, get: HttpGet = http_get, tasks: int = DEFAULT_TASKS
) -> DataFrame:
    """Request each distinct `file_url` once, skipping manifest entries without a name."""
    urls = entries.where(col("name").isNotNull()).select("file_url").distinct()
    return _fetch_responses(urls, col("file_url"), get, tasks)
