"""Tests for reports and data quality checks, using inputs small enough to verify by hand."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from bookyield.quality import queries as checks
from bookyield.quality import timeliness
from bookyield.reports import queries, spend
from bookyield.sources.inputs import Inputs
from bookyield.sources.webhooks import CANCELED, CREATED, NO_SHOW
from tests.builders import (
    document,
    download,
    make_ledger,
    make_spend_line,
    make_webhook_rows,
    write_inputs,
)
from tests.comparison import assert_same_rows, rows_of


def noon_timestamp(day: int) -> str:
    return f"2025-03-{day:02d}T12:00:00Z"


def test_detects_missing_webhooks_referenced_by_other_events(spark, tmp_path):
    payloads = [
        document("never booked", CANCELED),
        document("absent", NO_SHOW),
        document("moved", CANCELED, new_invitee="lost successor"),
        document("moved"),
        document("successor", old_invitee="never canceled"),
        document("never canceled"),
        document("heir", old_invitee="unheard of"),
        document("ignored", "invitee.updated"),
        document(None, CANCELED),
    ]
    missing_df = checks.webhook_missing_events(
        spark,
        write_inputs(tmp_path, raw_webhooks=make_webhook_rows(*payloads, *payloads)),
    )
    assert rows_of(missing_df.drop("account_id")) == [
        ("absent", CREATED, "file-00001.json"),
        ("lost successor", CREATED, "file-00002.json"),
        ("never booked", CREATED, "file-00000.json"),
        ("never canceled", CANCELED, "file-00004.json"),
        ("unheard of", CANCELED, "file-00006.json"),
        ("unheard of", CREATED, "file-00006.json"),
    ]


def test_suggests_mapped_channel_for_misspelled_channel(spark, tmp_path):
    lines = [
        make_spend_line(1),
        make_spend_line(2, channel=" Search"),
        make_spend_line(4, channel="print"),
        make_spend_line(8, channel=None),
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_campaign_data=[download("a", "t", lines, account) for account in (1, 2, 2)],
    )
    assert rows_of(
        checks.unmatched_spend_channels(spark, data_dir).drop("first_date", "last_date")
    ) == [
        (" Search", 2, 4.0, "search"),
        ("print", 2, 8.0, None),
    ]


def test_survival_censors_bookings_at_end_of_observation_window(spark, tmp_path):
    payloads = [
        document(
            "booked on the last day", at=noon_timestamp(9), start=noon_timestamp(20)
        ),
        document("canceled on day 1", at=noon_timestamp(1), start=noon_timestamp(20)),
        document("canceled on day 1", CANCELED, at=noon_timestamp(2)),
        document("met on day 2", at=noon_timestamp(1), start=noon_timestamp(3)),
        document("met on day 2", CANCELED, at=noon_timestamp(4)),
        document("canceled on day 4", at=noon_timestamp(1), start=None),
        document("canceled on day 4", CANCELED, at=noon_timestamp(5)),
        document("still waiting", at=noon_timestamp(1), start=noon_timestamp(20)),
    ]
    curve = queries.booking_survival(
        spark, write_inputs(tmp_path, raw_webhooks=make_webhook_rows(*payloads))
    )
    assert rows_of(curve.drop("marketing_channel")) == [
        (0, 5, 0, 1.0),
        (1, 4, 1, 0.75),
        (2, 3, 0, 0.75),
        (4, 2, 1, 0.375),
        (8, 1, 0, 0.375),
    ]


def test_reports_only_statistically_significant_zero_booking_streaks(spark):
    normal, zero = (4, 10.0), (0, 10.0)
    series = {
        (1, "broken"): [zero] * 3
        + [normal] * 5
        + [zero, (0, 0.0), zero, zero]
        + [normal] * 5
        + [zero, normal]
        + [zero] * 9,
        (2, "quiet"): [(1, 10.0), zero, zero, zero] * 5,
        (3, "free"): [(1, None)] * 3,
    }
    expected_streak = (
        1,
        "broken",
        date(2025, 1, 9),
        date(2025, 1, 12),
        3,
        30.0,
        30 * 44 / 150,
    )
    assert_same_rows(
        spend.find_zero_booking_streaks(make_ledger(spark, series)), [expected_streak]
    )


@pytest.mark.parametrize("retention", [0, 0.5, 0.999, 1])
def test_adstock_matches_recurrence_over_many_years(spark, tmp_path, retention):
    days = [date(2015, 1, 1) + timedelta(days=i) for i in range(3001)]
    amounts = [float(i % 7 - 2) if i % 100 == 0 else 0.0 for i in range(len(days))]
    lines = [
        make_spend_line(amount, str(day))
        for day, amount in zip(days, amounts, strict=True)
        if amount
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path, raw_campaign_data=[download("a", "t", lines)])
    )
    expected_adstock = accumulate(amounts, lambda acc, amount: amount + retention * acc)
    result = spend.compute_adstock(inputs.current_spend(), retention).select(
        "day", "spend", "carried_spend"
    )
    assert_same_rows(result, list(zip(days, amounts, expected_adstock, strict=True)))


def test_source_is_stale_when_gap_exceeds_historical_max(spark, tmp_path):
    def make_spend_download(account_id: int, *days: int) -> dict:
        return download(
            "a",
            "t",
            [make_spend_line(1, f"2025-02-{day:02d}") for day in days]
            + [make_spend_line(1, "2031-01-01")],
            account_id,
        )

    webhooks = make_webhook_rows(
        document("a", at=noon_timestamp(1)), document("b", at="soon"), "cut {"
    )
    downloads = [
        make_spend_download(1, 1, 2, 9),
        make_spend_download(2, 1, 2, 8),
        make_spend_download(3, 1, 2, 3),
    ]
    inputs = Inputs(
        spark,
        write_inputs(tmp_path, raw_webhooks=webhooks, raw_campaign_data=downloads),
    )
    assert rows_of(checks.source_freshness(spark, inputs).drop("last_day")) == [
        (1, "spend", 6, 0, False),
        (1, "webhooks", 0, 0, False),
        (2, "spend", 5, 1, False),
        (3, "spend", 0, 6, True),
    ]
    later_freshness = timeliness.check_freshness(
        inputs.webhooks(), inputs.downloads(), today=date(2025, 4, 1)
    )
    assert all(row.is_stale for row in later_freshness.collect())


def test_month_is_restated_by_data_arriving_after_close(spark, tmp_path):
    arrivals = [None, "2025-04-03T23:59:59Z", "2025-04-04T00:00:00Z"]
    base_rows = make_webhook_rows(document("a"), document("b"), document("c"))
    webhooks = [
        {**row, "s3_last_modified": arrival}
        for row, arrival in zip(base_rows, arrivals, strict=True)
    ]
    downloads = [
        download(
            "a",
            "2025-03-02T06:00:00",
            [make_spend_line(1), make_spend_line(1, channel="withdrawn")],
        ),
        download("a", "2025-04-03T23:59:59", [make_spend_line(10)]),
        download(
            "a",
            "2025-04-04T00:00:00",
            [make_spend_line(30), make_spend_line(4, channel="video")],
        ),
        download("a", "2025-04-05T00:00:00", "cut ["),
    ]
    data_dir = write_inputs(
        tmp_path, raw_webhooks=webhooks, raw_campaign_data=downloads * 2
    )
    assert rows_of(checks.monthly_cost_restatement(spark, data_dir)) == [
        ("2025-03", "search", 2, 10.0, 5.0, 3, 30.0, 10.0),
        ("2025-03", "video", 0, None, None, 0, 4.0, None),
    ]


def test_reports_include_bookings_with_null_account_id(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_webhooks=[{**make_webhook_rows(document("u"))[0], "account_id": None}],
    )
    assert rows_of(queries.campaign_spend_allocation(spark, data_dir)) == [
        ("search", "(none)", 1, 0.0)
    ]
    assert rows_of(
        queries.booking_spend_as_of(spark, data_dir).select("invitee_uri", "spend_date")
    ) == [("u", None)]
