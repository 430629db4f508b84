"""Tests for recovering fields from malformed webhooks. The malformed payloads are synthetic."""

from bookyield.quality.salvage import salvage_webhooks
from tests.builders import CHANNEL_MAP, document, make_input_df, make_webhook_rows
from tests.comparison import rows_of

COMPLETE_DOCUMENT = r""" {"n": [-1.5e+10, true, {}, [null, false], "]}"], "event": "a\"bé\\", "created_at": 17,
    "payload": {"uri": "u", "Email": "x", "scheduled_event": {"event_type": "page/video"}}}"""


def get_salvaged_rows(warehouse, payloads, *columns):
    webhooks = make_input_df(
        warehouse.spark, "raw_webhooks", make_webhook_rows(*payloads) * 2
    )
    salvaged_df = salvage_webhooks(
        warehouse, webhooks, make_input_df(warehouse.spark, "channel_map", CHANNEL_MAP)
    )
    return [row[1:] for row in rows_of(salvaged_df.select("source_file", *columns))]


def test_recovers_only_complete_strings_from_truncated_payloads(warehouse):
    payloads = [COMPLETE_DOCUMENT[:end] for end in range(2, len(COMPLETE_DOCUMENT))]
    values_by_suffix = {r'\\"': 'a"bé\\', '"u"': "u", 'video"': "video"}
    expected_strings = (
        [
            value if suffix in payload else None
            for suffix, value in values_by_suffix.items()
        ]
        for payload in payloads
    )
    expected = [("cut", None, None, *values) for values in expected_strings]
    columns = (
        "damage",
        "created_at",
        "invitee_email",
        "event",
        "invitee_uri",
        "marketing_channel",
    )
    assert get_salvaged_rows(warehouse, payloads, *columns) == expected


def test_unrecoverable_payloads_are_marked_unusable(warehouse):
    prefix = '{"event": "a", "x"'
    payloads = [
        "",
        " ",
        "<p>",
        '"text',
        "[",
        '[{"event": "a"}',
        "[{}, {}]",
        "[1]",
        "[]",
        "null",
    ]
    payloads += [
        prefix + suffix
        for suffix in (
            ": 01",
            ": tx",
            ' "y',
            ": [1}",
            ': "\\q',
            ': "a\nb',
            ": 1 2",
            ": 1} {",
            ": t ",
        )
    ]
    assert get_salvaged_rows(warehouse, payloads, "damage", "event") == [
        ("unusable", None)
    ] * len(payloads)


def test_salvage_matches_wrapped_payload_to_intact_copy_and_is_idempotent(warehouse):
    created = document("a", cancel_url="c")
    canceled = document("a", "invitee.canceled", cancel_url="c")
    payloads = [
        f" [{created}]\n",
        created[:-1],
        f"[{canceled}]",
        f"[{document('b')}]",
        created,
        created,
        document("b"),
    ]
    for _ in range(2):
        assert get_salvaged_rows(
            warehouse, payloads, "damage", "invitee_uri", "has_intact_copy"
        ) == [
            ("wrapped", "a", True),
            ("cut", "a", True),
            ("wrapped", "a", False),
            ("wrapped", "b", False),
        ]
