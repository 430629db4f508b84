"""Tests for JSON parsing. The malformed documents are synthetic."""

import json
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get_json_object

from bookyield.plans import silver
from bookyield.reports.bookings import answer_summary
from bookyield.sources import manifests
from bookyield.sources.bookings import bookings
from bookyield.sources.inputs import Inputs
from bookyield.sources.webhooks import FIELDS, creations, with_fields
from tests.builders import (
    CHANNEL_MAP,
    document,
    download,
    make_input_df,
    make_webhook_rows,
)
from tests.comparison import assert_same_rows, rows_of

NULL_ROW = (None, None, None)

SPEND_DOCUMENTS = {
    '[{"date": "d", "channel": "c", "spend": 1.5}]': [("d", "c", 1.5)],
    ' {"date": "d", "channel": "c", "spend": 2}': [("d", "c", 2.0)],
    '[{"date": "d", "channel": "c", "spend": "1.5"}, {"spend": "NaN"}, {"spend": true}]': [
        ("d", "c", None),
        NULL_ROW,
        NULL_ROW,
    ],
    '[{"Date": "d", "channel": 7, "note": "extra"}]': [(None, "7", None)],
    '[null, 3, "text", [{"spend": 1}], "{\\"spend\\": 1}", {"spend": 4}]': [NULL_ROW]
    * 5
    + [(None, None, 4.0)],
    '[{"spend": 1}, 3, {"spend": 2, "note": 1, "note": 2}]': [
        (None, None, 1.0),
        NULL_ROW,
        (None, None, 2.0),
    ],
    '["\\u007b\\"spend\\": 1}", {"channel": {"z": "{", "a": 2}}]': [
        NULL_ROW,
        (None, '{"z":"{","a":2}', None),
    ],
    '[{"spend": 1}],null]} junk': [],
    '[{"spend": 1}, {"spend"': [],
    '[{"spend": 1}] and more': [],
    '{"spend": 1}, {"spend": 2}': [],
    '[{"date": "d\n, "spend": 1}]': [],
    "[{'spend': 1}]": [],
    '[{"spend": NaN}]': [],
    "[]": [],
    "null": [],
    "12": [],
    "": [],
}


def parsed(spark, payloads, *fields):
    df = with_fields(
        make_input_df(spark, "raw_webhooks", make_webhook_rows(*payloads)), *fields
    )
    return [
        tuple(row)[1:]
        for row in sorted(df.select("source_file", "well_formed", *fields).collect())
    ]


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_flatten_spend_returns_expected_rows(spark):
    downloads = [download(payload, "stamp", payload) for payload in SPEND_DOCUMENTS]
    spend_df = silver.flatten_spend(
        make_input_df(spark, "raw_campaign_data", downloads)
    )
    assert_same_rows(
        spend_df.select(
            "source_file", "spend_date", "marketing_channel", "daily_spend"
        ),
        [
            (payload, *row)
            for payload, expected in SPEND_DOCUMENTS.items()
            for row in expected
        ],
    )


@pytest.mark.parametrize(
    "fields", [(), ("invitee_uri", "rescheduled"), ("answers", "event_start_time")]
)
def test_well_formed_matches_strict_parser_for_single_character_corruptions(
    spark, fields
):
    valid = document(
        "u",
        rescheduled=True,
        questions_and_answers=[{"answer": 12, "question": "q"}, {"answer": "b"}],
    )
    payloads = [
        valid[:pos] + inserted + valid[pos + num_deleted :]
        for pos in range(len(valid) + 1)
        for inserted in ("", '"', "\n", "\\", ",", "{", "}", "[", "]", "0")
        for num_deleted in (0, 1)
    ]
    payloads += [valid[:pos] for pos in range(len(valid))] + [
        valid[pos:] for pos in range(len(valid))
    ]
    assert [row[0] for row in parsed(spark, payloads, *fields)] == [
        is_json_object(payload) for payload in payloads
    ]


def test_non_string_values_are_serialized_as_compact_json(spark):
    values = ["1.50", "true", '{"z": 1, "a": [1, null]}', "null", '"a\\u00e9\\n"']
    payloads = [
        f'{{"payload": {{"tracking": {{"utm_content": {value}}}}}}}' for value in values
    ]
    expected = ["1.5", "true", '{"z":1,"a":[1,null]}', None, "aé\n"]
    assert [row[1] for row in parsed(spark, payloads, "utm_content")] == expected


def test_rescheduled_accepts_only_json_booleans(spark):
    payloads = [
        document("u", rescheduled=value) for value in (True, False, "true", 1, None)
    ]
    assert [
        row[1:] for row in parsed(spark, payloads, "rescheduled", "is_rescheduled")
    ] == [
        (True, "true"),
        (False, "false"),
        (None, "true"),
        (None, "1"),
        (None, None),
    ]


def test_last_duplicate_key_wins_and_keys_are_case_sensitive(spark):
    payloads = ['{"event": "a", "event": "b"}', '{"Event": "a"}']
    assert parsed(spark, payloads, "webhook_event_type") == [(True, "b"), (True, None)]


def test_payload_with_duplicate_key_and_type_mismatch_is_well_formed(spark):
    payload = '{"event": "a", "event": "b", "payload": 5}'
    assert parsed(spark, [payload], "webhook_event_type", "invitee_uri") == [
        (True, "b", None)
    ]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.text('ab "\\{[', max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["answer", "uri", "email"]), inner),
    max_leaves=6,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(json_values, json_values), min_size=20, max_size=40))
def test_type_mismatch_does_not_null_sibling_fields(spark, cases):
    def get_first_answer(answers):
        first = answers[0] if isinstance(answers, list) and answers else None
        answer = first.get("answer") if isinstance(first, dict) else None
        return (
            answer
            if answer is None or isinstance(answer, str)
            else json.dumps(answer, separators=(",", ":"))
        )

    payloads = [
        document("u", questions_and_answers=answers, tracking=tags, email="e")
        for answers, tags in cases
    ]
    rows = parsed(
        spark, payloads, "invitee_uri", "invitee_email", "phone_number", "utm_term"
    )
    assert rows == [
        (True, "u", "e", get_first_answer(answers), None) for answers, _ in cases
    ]


def test_parsed_values_are_independent_of_siblings(spark):
    values = [
        '{"z": 1, "a": 2}',
        '{"k": 1, "k": 2}',
        "12345678.5",
        "1.50",
        "1" * 40,
        '"{}"',
        "[1, {}]",
        "true",
    ]
    siblings = [
        '"tracking": "x"',
        '"scheduled_event": [1]',
        '"rescheduled": {"k": 1, "k": 2}',
        '"uri": 1, "uri": 2',
    ]
    invalid_elements = ["3", '"{}"', "[{}]", '{"x": 1, "x": 2}']

    def make_payload(
        value: str, sibling: str = '"other": 0', element: str = "{}"
    ) -> str:
        answers = f'[{{"question": "q", "answer": {value}}}, {element}]'
        return f'{{"payload": {{{sibling}, "questions_and_answers": {answers}, "email": {value}}}}}'

    cases = [
        (value, *others)
        for value in values
        for others in product(siblings, invalid_elements)
    ]
    payloads = [make_payload(*case) for case in cases] + [
        make_payload(case[0]) for case in cases
    ]
    fields = (
        "answers",
        "phone_number",
        "invitee_email",
        "utm_term",
        "event_uri",
        "rescheduled",
        "invitee_uri",
    )
    actual = [(row[1][0], row[2], row[3]) for row in parsed(spark, payloads, *fields)]
    assert actual[: len(cases)] == actual[len(cases) :]
    assert actual[0] == (("q", '{"z":1,"a":2}'), '{"z":1,"a":2}', '{"z":1,"a":2}')


@pytest.mark.parametrize("fields", [(), ("answers",)])
def test_rejects_unmatched_closing_brackets(spark, fields):
    suffixes = [",null]} junk", ",{}]}", "]}", ',null],"items":[{}', ',{}],"more":[0']
    assert not any(
        row[0]
        for row in parsed(
            spark, [document("u") + suffix for suffix in suffixes], *fields
        )
    )


def test_manifest_entries_are_parsed_despite_type_mismatch_and_duplicate_key(spark):
    run = {
        "run_id": 1,
        "http_status": 200,
        "manifest_json": '{"files":[{"name":"a"},3,{"name":"b","x":1,"x":2}]}',
    }
    entries = manifests.entries(make_input_df(spark, "spend_manifests", [run])).select(
        "position", "name"
    )
    assert rows_of(entries) == [(1, "a"), (2, None), (3, "b")]


def test_answer_summary_preserves_numeric_formatting(spark):
    template = [{"question": "Budget", "answer": 0}]
    payloads = [
        document(f"u{i}", questions_and_answers=template).replace(
            '"answer": 0', f'"answer": {literal}'
        )
        for i, literal in enumerate(["1.50", "1.50", "1.5"])
    ]
    webhooks = make_input_df(spark, "raw_webhooks", make_webhook_rows(*payloads))
    channel_map = make_input_df(spark, "channel_map", CHANNEL_MAP)
    summary = answer_summary(bookings(webhooks, channel_map, "answers"))
    assert rows_of(summary) == [("search", "Budget", 3, 3, 2, "1.50", 2)]


def test_single_parse_matches_get_json_object_per_column(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    paths = {
        name: FIELDS[name].path for name in silver.WEBHOOK_COLUMNS if name in FIELDS
    }
    paths["phone_number"] += "[0].answer"
    flat_df = silver.flatten_webhooks(
        inputs["raw_webhooks"], inputs["channel_map"], [*paths, "raw_json"]
    )
    expected = flat_df.select(
        *(
            get_json_object("raw_json", f"$.{path}").alias(name)
            for name, path in paths.items()
        )
    )
    assert len(paths) == 25
    assert_same_rows(flat_df.drop("raw_json"), expected)


def test_creations_matches_escaped_event_type_and_ignores_other_fields(spark):
    escaped = document("escaped").replace("invitee.created", "invitee\\u002Ecreated")
    false_positive = document("mention", "invitee.canceled", name="invitee.created")
    result = creations(
        make_input_df(
            spark,
            "raw_webhooks",
            make_webhook_rows(document("plain"), escaped, false_positive),
        ),
        "invitee_uri",
    )
    assert rows_of(result.select("invitee_uri")) == [("escaped",), ("plain",)]


def test_keep_untracked_labels_unmapped_pages_as_other(spark):
    webhooks = make_input_df(
        spark,
        "raw_webhooks",
        make_webhook_rows(document("a"), document("b", channel="unknown")),
    )
    args = (
        webhooks,
        make_input_df(spark, "channel_map", CHANNEL_MAP),
        ["invitee_uri", "marketing_campaign"],
    )
    assert rows_of(silver.flatten_webhooks(*args)) == [("a", "search")]
    assert rows_of(silver.flatten_webhooks(*args, keep_untracked=True)) == [
        ("a", "search"),
        ("b", "other"),
    ]
