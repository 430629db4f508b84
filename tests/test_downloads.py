"""Tests for spend feed downloads and retries. The feeds are synthetic, and no test accesses the network."""

import io
import json
from datetime import datetime, timedelta, timezone
from email.message import Message
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from bookyield.plans import bronze, silver
from bookyield.sinks import layout
from bookyield.sources import manifests, web
from tests.builders import make_spend_line
from tests.comparison import rows_of

RUN_AT = datetime(2025, 3, 10, 6, 0, tzinfo=timezone.utc)
SPEND_JSON = json.dumps([make_spend_line(5)])


def make_fake_get(responses: dict[str, tuple]) -> web.HttpGet:
    return lambda url: responses.get(url, (404, None))


def make_manifest_response(*file_names: str | None) -> tuple[int, str]:
    return 200, json.dumps({"files": [{"name": name} for name in file_names]})


def download_feeds(warehouse, get: web.HttpGet, run_at: datetime = RUN_AT) -> None:
    feeds_df = warehouse.spark.sql(
        "VALUES (1L, 'a/'), (1L, 'a/'), (2L, 'b/') AS feeds(account_id, base_url)"
    )
    runs_df = web.request_manifests(feeds_df, run_at, get)
    bronze.ingest_spend(
        warehouse, runs_df, web.request_files(manifests.entries(runs_df), get)
    )


def test_loads_listed_and_fallback_files_without_duplicate_requests(
    warehouse, tmp_path
):
    fake_get = make_fake_get(
        {
            "a/file_index.json": make_manifest_response(
                "twice.json", "twice.json", "silent.json", None
            ),
            "a/twice.json": (200, "é€"),
            "a/silent.json": web.NO_RESPONSE,
            "b/spend_data_2025-03-09.json": (200, ""),
        }
    )

    def get_once(url: str) -> tuple:
        (tmp_path / url.replace("/", " ")).touch(exist_ok=False)
        return fake_get(url)

    download_feeds(warehouse, get_once)
    loaded_df = (
        warehouse.table(layout.RAW_SPEND)
        .read()
        .select("account_id", "raw_json", "is_fallback_generated")
    )
    assert rows_of(loaded_df) == [(1, "é€", False), (1, "é€", False), (2, "", True)]
    failure_counts_df = (
        warehouse.table(layout.FAILED_DOWNLOADS).read().groupBy("reason").count()
    )
    assert rows_of(failure_counts_df) == [
        ("http_error", 6),
        ("no_name", 1),
        ("no_response", 1),
    ]
    assert len(list(tmp_path.iterdir())) == 2 + 2 + 7


def test_retry_loads_missing_files_once_and_propagates_to_silver(warehouse):
    def load_silver_files() -> list[tuple]:
        return rows_of(
            silver.append_spend(
                warehouse, warehouse.table(layout.RAW_SPEND).read()
            ).select("source_file")
        )

    file_names = ["fine.json", "healed.json", "flaky.json", "flaky.json", "gone.json"]
    empty_feed = {"b/file_index.json": make_manifest_response()}
    day1_responses = {
        "a/file_index.json": make_manifest_response(*file_names),
        "a/fine.json": (200, SPEND_JSON),
        **empty_feed,
    }
    download_feeds(warehouse, make_fake_get(day1_responses))
    day2_responses = {
        "a/file_index.json": make_manifest_response("healed.json", "flaky.json"),
        "a/healed.json": (200, SPEND_JSON),
        **empty_feed,
    }
    download_feeds(warehouse, make_fake_get(day2_responses), RUN_AT + timedelta(days=1))
    assert load_silver_files() == [("fine.json",), ("healed.json",)]

    request_files = partial(
        web.request_files,
        get=make_fake_get({f"a/{name}": (200, SPEND_JSON) for name in file_names[:3]}),
    )
    for days in (2, 3):
        assert (
            bronze.retry_spend(
                warehouse, request_files, RUN_AT + timedelta(days=days)
            ).total_files
            == 3
        )
    assert load_silver_files() == [("fine.json",), ("flaky.json",), ("healed.json",)]
    assert rows_of(
        bronze.get_unresolved_failures(warehouse).select("file_url", "reason")
    ) == [("a/gone.json", "http_error")]


@pytest.mark.parametrize(
    ("content_type", "body"),
    [("application/json", "é".encode()), ("text/plain; charset=latin-1", b"\xe9")],
)
def test_http_get_decodes_body_using_content_type_charset(
    monkeypatch, content_type, body
):
    headers = Message()
    headers["Content-Type"] = content_type
    monkeypatch.setattr(
        web,
        "urlopen",
        lambda url, timeout: addinfourl(io.BytesIO(body), headers, url, 200),
    )
    assert web.http_get("https://spend.example/a.json") == (200, "é")


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            HTTPError(
                "https://spend.example/a.json", 403, "Forbidden", Message(), None
            ),
            (403, None),
        ),
        (URLError("unknown host"), web.NO_RESPONSE),
        (TimeoutError(), web.NO_RESPONSE),
    ],
)
def test_http_get_returns_failure_instead_of_raising(monkeypatch, error, expected):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    assert web.http_get("https://spend.example/a.json") == expected


def test_http_get_rejects_local_file_and_malformed_urls(tmp_path):
    (tmp_path / "private.json").write_text(SPEND_JSON)
    for url in ((tmp_path / "private.json").as_uri(), "no scheme", "http://["):
        assert web.http_get(url) == web.NO_RESPONSE
