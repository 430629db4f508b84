"""Boundary-condition tests for the reports, with hand-calculated expected rows."""

import json
from datetime import date, datetime
from functools import partial

import pytest

from bookyield.cli import get_query_registry
from bookyield.sources.webhooks import CANCELED, CREATED, NO_SHOW
from tests.builders import (
    document,
    download,
    make_spend_line,
    make_webhook_rows,
    write_inputs,
)
from tests.comparison import assert_same_rows

# 3 March 2025 is a Monday.
march_date = partial(date, 2025, 3)


def noon_timestamp(day: int) -> str:
    return f"{march_date(day)}T12:00:00Z"


def make_spend_record(amount, day: int, channel: str = "search") -> dict:
    return make_spend_line(amount, str(march_date(day)), channel)


def make_meeting_webhook(uri: str, meeting_uri: str, start: str, end: str) -> str:
    meeting = {
        "uri": meeting_uri,
        "start_time": f"2025-03-{start}:00Z",
        "end_time": f"2025-03-{end}:00Z",
    }
    return json.dumps(
        {
            "event": CREATED,
            "created_by": "host",
            "payload": {"uri": uri, "scheduled_event": meeting},
        }
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        name: str, expected: list[tuple], webhooks=(), spend=(), **tables: list[dict]
    ) -> None:
        tables = {
            "raw_webhooks": make_webhook_rows(*webhooks),
            "raw_campaign_data": [download("a", "t", list(spend))],
        } | tables
        assert_same_rows(
            get_query_registry()[name](spark, write_inputs(tmp_path / name, **tables)),
            expected,
        )

    return assert_query_result


def test_aligned_period_is_inclusive_and_requires_overlap(check):
    webhooks = [document(f"u{day}", at=noon_timestamp(day)) for day in (1, 2, 4)] + [
        document("v", at=noon_timestamp(9), channel="video")
    ]
    webhooks += [
        document(f"s{day}", at=noon_timestamp(day), channel="social") for day in (1, 3)
    ]
    spend = [
        make_spend_record(10, 2),
        make_spend_record(20, 4),
        make_spend_record(40, 5),
        make_spend_record(1, 8, "video"),
        make_spend_record(5, 2, "social"),
    ]
    expected = [
        ("search", march_date(2), march_date(4), 2, 30.0, 15.0),
        ("social", march_date(2), march_date(2), 0, 5.0, None),
    ]
    check("aligned_cost_per_booking", expected, webhooks, spend)


def test_leaderboard_ties_share_rank_and_missing_weeks_count_as_zero(check):
    webhooks = [
        document("sunday", at="2025-03-03T00:30:00+01:00"),
        document("later", at=noon_timestamp(17)),
    ]
    webhooks += [
        document(f"{channel}{day}", at=noon_timestamp(day), channel=channel)
        for channel in ("search", "video")
        for day in (3, 9)
    ]
    expected = [
        (1, date(2025, 2, 24), "search", 1, 1, None, 1),
        (1, march_date(3), "search", 2, 1, 4.0, 1),
        (1, march_date(3), "video", 2, 1, None, 2),
        (1, march_date(3), "social", 1, 3, None, 1),
        (1, march_date(17), "search", 1, 1, None, 1),
    ]
    webhooks.append(document("third", at=noon_timestamp(4), channel="social"))
    check(
        "weekly_channel_leaderboard",
        expected,
        webhooks,
        [make_spend_record(8, 9), make_spend_record(99, 10)],
    )


def test_spend_is_allocated_within_month_and_remainder_is_unallocated(check):
    webhooks = [
        document(f"u{i}", tracking={"utm_campaign": campaign})
        for i, campaign in enumerate([" Spring", "spring", " "])
    ]
    expected = [
        ("search", "spring", 2, 20.0),
        ("search", "(none)", 1, 10.0),
        ("search", "(unallocated)", 0, 7.0),
        ("video", "(none)", 1, 0.0),
    ]
    webhooks.append(document("free", channel="video"))
    check(
        "campaign_spend_allocation",
        expected,
        webhooks,
        [make_spend_record(30, 31), make_spend_line(7, "2025-04-01")],
    )


def test_group_meetings_are_deduplicated_and_adjacent_meetings_do_not_overlap(check):
    webhooks = [
        make_meeting_webhook("a", "group", "02T23:30", "03T01:00"),
        make_meeting_webhook("b", "group", "05T10:00", "05T20:00"),
        make_meeting_webhook("c", "overlapping", "03T00:30", "03T01:30"),
        make_meeting_webhook("d", "next", "03T01:30", "03T02:00"),
        make_meeting_webhook("e", "no length", "03T01:45", "03T01:45"),
        make_meeting_webhook("f", "canceled", "03T01:45", "03T03:00"),
        document("f", CANCELED),
    ]
    check(
        "host_weekly_load",
        [("host", date(2025, 2, 24), 1, 2, 1.5), ("host", march_date(3), 2, 2, 1.5)],
        webhooks,
    )
    expected_overlaps = [
        ("host", "group", datetime(2025, 3, 2, 23, 30), datetime(2025, 3, 3, 1), 1),
        (
            "host",
            "overlapping",
            datetime(2025, 3, 3, 0, 30),
            datetime(2025, 3, 3, 1, 30),
            1,
        ),
    ]
    check("host_double_bookings", expected_overlaps, webhooks)


def test_manifest_is_diffed_against_previous_valid_manifest(check):
    def make_manifest(*entries: tuple) -> dict:
        return {
            "files": [
                {"name": name, "last_modified": last_modified}
                for name, last_modified in entries
            ]
        }

    manifests = [
        make_manifest(
            ("kept", "2"), ("changed", "1"), ("unstamped", None), ("gone", "1")
        ),
        {"no list": 1},
        make_manifest(
            ("kept", "1"),
            ("kept", "2"),
            ("changed", "2"),
            ("unstamped", "1"),
            ("new", None),
            (None, "1"),
        ),
    ]
    feed = {"base_url": "feed/", "run_at": datetime(2025, 3, 1), "http_status": 399}
    runs = [
        {"run_id": run_id, "manifest_json": json.dumps(manifest), **feed}
        for run_id, manifest in enumerate(manifests)
    ]
    expected = [
        (2, "changed", 0, "updated"),
        (2, "gone", 0, "removed"),
        (2, "new", 0, "added"),
    ]
    check("manifest_changes", expected, spend_manifests=runs)


def test_daily_rolling_monthly_and_net_cost_per_booking(check):
    webhooks = [
        document("before", at=noon_timestamp(1), email="a"),
        document("same", at=noon_timestamp(9), email=" A"),
    ]
    webhooks += [
        document("canceled", at=noon_timestamp(9), email="b"),
        document("canceled", CANCELED),
    ]
    spend = [
        make_spend_record(10, 2),
        make_spend_record(8, 9),
        make_spend_record(-2, 9),
    ]
    daily = [
        (march_date(1), 1, None, None),
        (march_date(2), 0, 10.0, None),
        (march_date(9), 2, 6.0, 3.0),
    ]
    check(
        "daily_cost_per_booking",
        [(1, "search", *row) for row in daily],
        webhooks,
        spend,
    )
    rolling = [(march_date(day), 10.0, 1, 10.0) for day in range(2, 8)]
    rolling += [(march_date(8), 10.0, 0, None), (march_date(9), 6.0, 2, 3.0)]
    check(
        "rolling_cost_per_booking",
        [(1, "search", *row) for row in rolling],
        webhooks,
        spend,
    )
    levels = [
        ("detail", "2025-03", "search"),
        ("month", "2025-03", "all"),
        ("channel", "all", "search"),
    ]
    rollup = [(*level, 3, 16.0, 16 / 3) for level in [*levels, ("total", "all", "all")]]
    check("monthly_channel_rollup", rollup, webhooks, spend)
    check(
        "net_cost_per_booking", [("search", 3, 2, 1, 16.0, 8.0, 16.0)], webhooks, spend
    )


def test_spike_requires_seven_prior_days_and_spend_above_three_times_median(check):
    amounts = [10, 10, 10, 10, 10, 10, 99, 30, 30.01]
    spend = [
        make_spend_record(amount, day) for day, amount in enumerate(amounts, start=1)
    ]
    check(
        "spend_spikes", [(1, "search", march_date(9), 30.01, 10.0, 3.001)], spend=spend
    )


def test_zero_spend_is_not_a_calendar_gap_but_is_excluded_from_as_of_join(check):
    spend = [
        make_spend_record(5, 2),
        make_spend_record(-7, 2),
        make_spend_record(0, 3),
        make_spend_record("9", 4),
        make_spend_record(1, 6),
    ]
    check(
        "spend_calendar_gaps",
        [(1, "search", march_date(4), march_date(5), 2)],
        spend=spend,
    )
    expected = [
        ("u1", "search", march_date(1), None, None, None),
        ("u5", "search", march_date(5), march_date(2), -2.0, 3),
        ("u6", "search", march_date(6), march_date(6), 1.0, 0),
    ]
    check(
        "booking_spend_as_of",
        expected,
        [document(f"u{day}", at=noon_timestamp(day)) for day in (1, 5, 6)],
        spend,
    )


def test_lead_time_buckets_include_lower_bound(check):
    start_times = [
        None,
        "2025-03-02T11:00:00Z",
        noon_timestamp(2),
        noon_timestamp(3),
        noon_timestamp(5),
        noon_timestamp(9),
    ]
    webhooks = [
        document(f"u{i}", at=noon_timestamp(2), start=start)
        for i, start in enumerate(start_times)
    ] + [document("u2", CANCELED)]
    buckets = {
        "unknown": None,
        "past": -1.0,
        "under_1d": 0.0,
        "under_3d": 24.0,
        "under_7d": 72.0,
        "7d_or_more": 168.0,
    }
    check(
        "booking_lead_time",
        [
            ("search", bucket, 1, hours, float(hours == 0))
            for bucket, hours in buckets.items()
        ],
        webhooks,
    )


def test_cohorts_attribution_and_contact_history_group_bookings_by_person(check):
    webhooks = [
        document("b", at=noon_timestamp(3), email="ann", name="Ann", channel="video"),
        document("a", at=noon_timestamp(3), email="ANN", name="A."),
        document("c", at=noon_timestamp(17), email="ann", name="Anne", channel="video"),
        document("d", at=noon_timestamp(9), email="bo"),
    ]
    check(
        "repeat_booking_cohorts",
        [(march_date(3), "search", 0, 2, 1.0), (march_date(3), "search", 2, 1, 0.5)],
        webhooks,
    )
    check(
        "multi_touch_attribution",
        [("search", 2, 1, 4 / 3, 7 / 6), ("video", 0, 1, 2 / 3, 5 / 6)],
        webhooks,
    )
    versions = [
        ("ann", 1, "Ann", None, datetime(2025, 3, 3, 12), datetime(2025, 3, 17, 12)),
        ("ann", 2, "Anne", None, datetime(2025, 3, 17, 12), None),
        ("bo", 1, None, None, datetime(2025, 3, 9, 12), None),
    ]
    check("invitee_contact_history", versions, webhooks)


def test_utm_tags_are_normalized_and_ad_ties_break_lexicographically(check):
    ads = ["Z", " z", "c", "b", 7, ""]
    webhooks = [
        document(f"u{i}", tracking={"utm_content": ad, "utm_source": "G " * (i < 2)})
        for i, ad in enumerate(ads)
    ]
    check(
        "top_ad_content",
        [(1, "search", 1, "z", 2), (1, "search", 2, "7", 1), (1, "search", 3, "b", 1)],
        webhooks,
    )
    sources = [
        ("search", "g", "(none)", 2, 1 / 3),
        ("search", "(none)", "(none)", 4, 2 / 3),
    ]
    check("utm_source_by_channel", sources, webhooks)


def test_outcome_precedence_is_rescheduled_then_canceled_then_no_show(check):
    webhooks = [document(uri, at=noon_timestamp(3)) for uri in "abcd"] + [
        document(uri, NO_SHOW) for uri in "abc"
    ]
    webhooks += [document(uri, CANCELED, rescheduled="true") for uri in "abx"]
    webhooks.append(document("a", CANCELED, rescheduled=True))
    check(
        "weekly_booking_outcomes",
        [(march_date(3), "search", 4, 1, 1, 1, 1, 0.25)],
        webhooks,
    )


def test_reschedule_and_identity_links_resolve_transitively_and_handle_cycles(check):
    def make_phone_answers(number: str) -> list[dict]:
        return [{"answer": number}]

    webhooks = [
        document("a", channel="video", old_invitee="unknown", email="x"),
        document(
            "b",
            old_invitee="a",
            email="X",
            questions_and_answers=make_phone_answers("555-0100"),
        ),
        document(
            "c", old_invitee="b", questions_and_answers=make_phone_answers("5550100")
        ),
        document(
            "d", old_invitee="d", questions_and_answers=make_phone_answers("555010")
        ),
        document(
            "e", old_invitee="d", questions_and_answers=make_phone_answers("555010")
        ),
    ]
    chains = [(uri, "a", depth, "video") for depth, uri in enumerate("abc")] + [
        (uri, None, None, None) for uri in "de"
    ]
    check("reschedule_chains", chains, webhooks)
    check(
        "invitee_identity_clusters",
        [*((uri, "a", 3) for uri in "abc"), ("d", "d", 1), ("e", "e", 1)],
        webhooks,
    )


def test_slot_heatmap_uses_invitee_timezone_with_dst(check):
    webhooks = [
        document(f"u{day}", start=noon_timestamp(day), timezone="America/New_York")
        for day in (8, 9)
    ]
    webhooks += [
        document("unknown", start=noon_timestamp(10), timezone="Mars"),
        document("undated", start="soon"),
    ]
    check(
        "booking_slot_heatmap",
        [("search", 6, 7, 1), ("search", 7, 8, 1), ("search", 1, 12, 1)],
        webhooks,
    )


def test_reconciliation_accounts_for_every_bronze_row(check):
    webhooks = [
        "[",
        document("a", "Invitee.created"),
        document("b", channel="other"),
        document("c", start="2025-02-30"),
    ]
    webhooks += [document("d")] * 2 + [
        document("e", channel="search/", tracking={"utm_source": tag}) for tag in " x"
    ]
    check("booking_reconciliation", [(1, 8, 1, 1, 3, 1, 2)], webhooks)
    events = [
        ("Invitee.created", "search", 1),
        (CREATED, "other", 3),
        (CREATED, "search", 3),
    ]
    check("daily_events_by_source", [(march_date(1), *row) for row in events], webhooks)
    check(
        "unmapped_event_types",
        [("page/search/", 1, 1, *[datetime(2025, 3, 1, 10)] * 2)],
        webhooks,
    )


def test_delivery_is_late_only_when_lag_exceeds_one_hour(check):
    arrival_times = [
        "2025-03-01T09:59:59Z",
        "2025-03-01T12:00:00+01:00",
        "2025-03-01T11:00:01",
        "soon",
    ]
    rows = [
        {**row, "s3_last_modified": arrived_at}
        for row, arrived_at in zip(
            make_webhook_rows(*[document("u")] * 4), arrival_times
        )
    ] * 2
    check(
        "webhook_delivery_lag",
        [(march_date(1), 3, 1, 3600.0, 3600.98, 3601.0)],
        raw_webhooks=rows,
    )
    arrival_range = datetime(2025, 3, 1, 9, 59, 59), datetime(2025, 3, 1, 11, 0, 1)
    check(
        "webhook_redeliveries",
        [(CREATED, "u", 8, 4, "file-00000.json", *arrival_range)],
        raw_webhooks=rows,
    )


def test_spend_revisions_detect_changed_totals_between_valid_downloads(check):
    downloads = [
        download(
            "a",
            "t1",
            [make_spend_record(5, 1), make_spend_record(5, 1), make_spend_record(1, 2)],
        ),
        download("a", "t2", "cut ["),
        download("a", "t3", [make_spend_record(10.004, 1), make_spend_record(2, 3)]),
    ]
    revisions = [
        ("feed/1/a", "t3", march_date(2), "search", 1.0, None),
        ("feed/1/a", "t3", march_date(3), "search", None, 2.0),
    ]
    check("spend_revisions", revisions, raw_campaign_data=downloads * 2)
    check(
        "spend_reconciliation",
        [("2025-03", "search", 46.008, 18.004, 12.004)],
        raw_campaign_data=downloads * 2,
    )
    responses = [
        {"file_url": f"feed/1/{name}", "http_status": 200, "content": "cut [ "}
        for name in "ab"
    ]
    changed_files = [("feed/1/a", "changed", "t2", 6), ("feed/1/b", "new", None, 6)]
    check(
        "spend_changed_files",
        changed_files,
        raw_campaign_data=downloads[:2],
        spend_files=responses,
    )


def test_nowcast_adjusts_recent_days_using_historical_arrival_delays(check):
    booking_and_arrival_days = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 2),
        (2, 3),
        (3, 3),
        (3, None),
        (3, 2),
    ]
    rows = make_webhook_rows(
        *(
            document(f"u{i}", at=noon_timestamp(booking_day))
            for i, (booking_day, _) in enumerate(booking_and_arrival_days)
        )
    )
    timestamped_rows = [
        row | {"s3_last_modified": day and noon_timestamp(day)}
        for row, (_, day) in zip(rows, booking_and_arrival_days)
    ]
    # Three quarters of bookings arrived within one day, and two thirds of those on the same day.
    expected = [
        ("search", march_date(1), 4, 1.0, 4.0),
        ("search", march_date(2), 3, 0.75, 4.0),
    ]
    check(
        "booking_nowcast",
        [*expected, ("search", march_date(3), 3, 0.5, 6.0)],
        raw_webhooks=timestamped_rows,
    )


def test_nowcast_treats_days_as_complete_without_arrival_timestamps(check):
    check("booking_nowcast", [("search", march_date(1), 1, 1.0, 1.0)], [document("u")])


def test_price_and_mix_effects_sum_to_month_over_month_change(check):
    bookings = (
        [(2, "search")] * 2
        + [(2, "video")] * 2
        + [(3, "search")]
        + [(3, "video")] * 3
        + [(5, "search")]
    )
    webhooks = [
        document(f"u{i}", at=f"2025-0{month}-01T00:00:00Z", channel=channel)
        for i, (month, channel) in enumerate(bookings)
    ]
    spend = [
        make_spend_line(20, "2025-02-28"),
        make_spend_line(60, "2025-02-01", "video"),
    ]
    spend += [
        make_spend_record(14, 1),
        make_spend_record(90, 31, "video"),
        make_spend_record(8, 9, "social"),
    ]
    channel_effects = [("search", 1.5, 3.0), ("video", 0.0, 1.5), ("social", 0.0, 2.0)]
    check(
        "cost_change_drivers",
        [
            (1, "2025-03", channel, 20.0, 28.0, *effects)
            for channel, *effects in channel_effects
        ],
        webhooks,
        spend,
    )


def test_freed_time_merges_overlaps_and_requires_all_invitees_to_cancel(check):
    webhooks = [
        make_meeting_webhook("a", "first", "03T09:00", "03T11:00"),
        make_meeting_webhook("b", "second", "03T10:00", "03T13:00"),
    ]
    webhooks += [
        make_meeting_webhook("c", "before", "03T08:00", "03T09:00"),
        make_meeting_webhook("d", "refill", "03T12:00", "03T14:00"),
    ]
    webhooks += [
        make_meeting_webhook(uri, "group", "04T09:00", "04T10:00") for uri in "ef"
    ]
    webhooks += [
        make_meeting_webhook("g", "next week", "10T09:00", "10T09:30"),
        *(document(uri, CANCELED) for uri in "abeg"),
    ]
    check(
        "canceled_slot_refills",
        [
            ("host", march_date(3), 4.0, 1.0, 0.25),
            ("host", march_date(10), 0.5, 0.0, 0.0),
        ],
        webhooks,
    )


def test_cancellations_are_deduplicated_and_24_hours_is_not_short_notice(check):
    def make_cancellation(
        uri: str, canceled_at: str | None, reason: str, **kwargs
    ) -> str:
        cancellation = {"canceler_type": "invitee", "reason": reason}
        return document(
            uri,
            CANCELED,
            canceled_at,
            start=noon_timestamp(5),
            cancellation=cancellation,
            **kwargs,
        )

    webhooks = [
        make_cancellation("a", noon_timestamp(4), " Ill"),
        make_cancellation("a", noon_timestamp(5), "again"),
        make_cancellation("b", noon_timestamp(6), "ill"),
    ]
    webhooks += [
        make_cancellation("c", None, "ILL", rescheduled=True),
        document("d", CANCELED, start=None, cancellation="text"),
    ]
    expected = [
        ("search", "invitee", "ill", 3, 1, 1, 0.0),
        ("search", "(none)", "(none)", 1, 0, 0, None),
    ]
    check("cancellation_reasons", expected, webhooks)


def test_campaign_is_flagged_only_when_loss_rate_is_significant(check):
    booking_counts = {"cheap": 7, "tiny": 1, "good": 9}
    webhooks = [
        document(f"{campaign}{i}", tracking={"utm_campaign": campaign})
        for campaign in booking_counts
        for i in range(booking_counts[campaign])
    ]
    webhooks += [document(f"cheap{i}", CANCELED) for i in range(7)]
    webhooks += [
        document("tiny0", NO_SHOW),
        document("good0", CANCELED, rescheduled=True),
    ]
    expected = [
        (1, "cheap", 7, 7, 1.0, 0.5, 3 / 2**7, True),
        (1, "tiny", 1, 1, 1.0, 0.5, 1.0, False),
        (1, "good", 8, 0, 0.0, 0.5, 1.0, False),
    ]
    check("campaign_loss_rates", expected, webhooks)
