"""Parse webhook documents into columns.

JSON parsing dominates the cost of nearly every job, so callers specify the fields they need and each
document is parsed once, with a schema pruned to those fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    regexp_replace,
    size,
    transform,
)

from bookyield.functions.parsing import (
    JSON_NUMBER_PATTERN,
    pushdown_barrier,
    parse_object,
)
from bookyield.functions.text import normalized, phone_digits
from bookyield.functions.times import instant

# Event types sent by the scheduling service.
CREATED = "invitee.created"
CANCELED = "invitee.canceled"
NO_SHOW = "invitee_no_show.created"

# Default channel for booking pages with no mapped campaign.
UNTRACKED_CHANNEL = "other"

TRACKING_TAGS = ("utm_campaign", "utm_source", "utm_medium", "utm_content", "utm_term")

_ANSWERS_SCHEMA = "array<struct<question:string,answer:string>>"
_OBJECT_TYPE = "object"
_ASCII_ESCAPE = r"\u00"


class Field(NamedTuple):
    """A column's JSON path, the type to parse it as, and the conversion to apply."""

    path: str
    json_type: str = "string"
    convert: Callable[[Column], Column] = lambda value: value
    # Whether to preserve the original formatting of numeric answers; otherwise 1.50 becomes 1.5.
    digits_as_written: bool = False

    def clashes_with(self, other: Field) -> bool:
        """Return whether both fields parse the same path differently and therefore need separate passes."""
        return self.path == other.path and self._replace(convert=other.convert) != other


FIELDS = {
    # Raw string fields.
    "webhook_received_at": Field("created_at"),
    "webhook_created_by": Field("created_by"),
    "webhook_event_type": Field("event"),
    "invitee_email": Field("payload.email"),
    "invitee_first_name": Field("payload.first_name"),
    "invitee_last_name": Field("payload.last_name"),
    "invitee_full_name": Field("payload.name"),
    "invitee_status": Field("payload.status"),
    "invitee_timezone": Field("payload.timezone"),
    "is_rescheduled": Field("payload.rescheduled"),
    "event_uri": Field("payload.scheduled_event.uri"),
    "event_name": Field("payload.scheduled_event.name"),
    "event_start_time": Field("payload.scheduled_event.start_time"),
    "event_end_time": Field("payload.scheduled_event.end_time"),
    "event_status": Field("payload.scheduled_event.status"),
    "event_type_uri": Field("payload.scheduled_event.event_type"),
    "phone_number": Field(
        "payload.questions_and_answers",
        _ANSWERS_SCHEMA,
        lambda value: get(value, 0)["answer"],
    ),
    **{name: Field(f"payload.tracking.{name}") for name in TRACKING_TAGS},
    "cancel_url": Field("payload.cancel_url"),
    "reschedule_url": Field("payload.reschedule_url"),
    "invitee_uri": Field("payload.uri"),
    "old_invitee_uri": Field("payload.old_invitee"),
    "new_invitee_uri": Field("payload.new_invitee"),
    "canceler_type": Field("payload.cancellation.canceler_type"),
    "cancel_reason": Field("payload.cancellation.reason"),
    # Typed and normalized fields.
    "created_at": Field("created_at", convert=instant),
    "start_at": Field("payload.scheduled_event.start_time", convert=instant),
    "end_at": Field("payload.scheduled_event.end_time", convert=instant),
    "person": Field("payload.email", convert=normalized),
    "rescheduled": Field("payload.rescheduled", "boolean"),
    "answers": Field(
        "payload.questions_and_answers", _ANSWERS_SCHEMA, digits_as_written=True
    ),
    "has_meeting": Field(
        "payload.scheduled_event", _OBJECT_TYPE, lambda value: value.isNotNull()
    ),
}

# Fields stored in the parsed webhooks table. Only one report needs the others, and it reads them from bronze.
COMMON_FIELDS = tuple(
    name for name in FIELDS if name not in ("canceler_type", "cancel_reason")
)


def _non_blank_answers(answers: Column) -> Column:
    return array_compact(transform(coalesce(answers["answer"], array()), normalized))


# Small values derived from one of the large `FIELDS`. Requesting these avoids shuffling the large source field.
DERIVED_FIELDS = {
    "phone": ("phone_number", phone_digits),
    "answers_given": ("answers", lambda answers: size(_non_blank_answers(answers))),
    "left_phone": (
        "answers",
        lambda answers: exists(
            _non_blank_answers(answers), lambda text: phone_digits(text).isNotNull()
        ),
    ),
}


def _build_schema(fields: Iterable[Field]) -> str:
    """Build the minimal nested DDL schema that covers the fields."""

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return f"struct<{','.join(f'{key}:{to_ddl(child)}' for key, child in node.items())}>"

    # The parser requires the first field to be a string.
    root: dict = {"event": "string"}
    for field in fields:
        *parents, key = field.path.split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node.setdefault(key, {} if field.json_type == _OBJECT_TYPE else field.json_type)
    return to_ddl(root)


def _extract_field_values(fields: Mapping[str, Field]) -> dict[str, Column]:
    return {
        name: field.convert(col(f"_document.{field.path}"))
        for name, field in fields.items()
    }


def _parse_missing_fields(webhooks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the missing fields in one pass, deferring any conflicting fields to another pass."""
    columns, fields = webhooks.columns, {}
    for name in names:
        if name not in columns and not any(
            FIELDS[name].clashes_with(other) for other in fields.values()
        ):
            fields[name] = FIELDS[name]
    if not fields and "well_formed" in columns:
        return webhooks
    json_text = col("raw_json")
    if any(field.digits_as_written for field in fields.values()):
        json_text = regexp_replace(
            json_text, rf'("answer"\s*:\s*)({JSON_NUMBER_PATTERN})', '$1"$2"'
        )
    new_columns = {
        "well_formed": isnotnull("_document"),
        **_extract_field_values(fields),
    }
    parsed = webhooks.withColumn(
        "_document",
        pushdown_barrier(parse_object(json_text, _build_schema(fields.values()))),
    )
    return _parse_missing_fields(
        parsed.withColumns(new_columns).drop("_document"), names
    )


def with_fields(webhooks: DataFrame, *names: str) -> DataFrame:
    """Add the named `FIELDS` and `DERIVED_FIELDS` from `raw_json`, plus `well_formed`: whether it is one JSON object.

    Existing columns are not parsed again, so previously parsed rows do not need `raw_json`.
    Supports streaming DataFrames.
    """
    derived = {name: DERIVED_FIELDS[name] for name in names if name in DERIVED_FIELDS}
    parsed = _parse_missing_fields(
        webhooks, [derived[name][0] if name in derived else name for name in names]
    )
    parsed = parsed.withColumns(
        {name: compute(col(field)) for name, (field, compute) in derived.items()}
    )
    return parsed.select(*dict.fromkeys([*webhooks.columns, "well_formed", *names]))


def with_optional_fields(webhooks: DataFrame, *names: str) -> DataFrame:
    """Add string `FIELDS`. Spark prunes the parse if none are used, but repeats it for each field it filters on."""
    fields = {name: FIELDS[name] for name in names}
    parsed = webhooks.withColumn(
        "_document", parse_object(col("raw_json"), _build_schema(fields.values()))
    )
    return parsed.withColumns(_extract_field_values(fields)).drop("_document")


def documents(webhooks: DataFrame, *names: str) -> DataFrame:
    """Return the well-formed rows with the named `FIELDS`, including duplicates."""
    return with_fields(webhooks, *names).filter("well_formed").drop("well_formed")


def is_event(*event_types: str) -> Column:
    """Return whether `webhook_event_type` exactly matches one of `event_types`."""
    return col("webhook_event_type").isin(*event_types)


def creations(webhooks: DataFrame, *names: str) -> DataFrame:
    """Return the `documents` that are booking creation events, on any booking page.

    A substring search is much cheaper than parsing (Palkar et al., "Filter Before You Parse", VLDB 2018), so a
    document is parsed only if it contains the event name or a Unicode escape that could encode part of it.
    """
    if "raw_json" in webhooks.columns:
        webhooks = webhooks.filter(
            col("raw_json").contains(CREATED) | col("raw_json").contains(_ASCII_ESCAPE)
        )
    return documents(webhooks, "webhook_event_type", *names).filter(is_event(CREATED))


def with_channel(
    df: DataFrame, channel_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `marketing_channel` by joining the channel map on `event_type_uri`.

    There is no broadcast hint: Spark broadcasts the map while its measured size is under the session's
    threshold, and otherwise uses a shuffle join and splits the partitions skewed by popular booking pages.
    """
    channels = channel_map.select(
        "event_type_uri", col("marketing_campaign").alias("marketing_channel")
    )
    return df.join(channels, "event_type_uri", how)


def get_tracked_creations(
    webhooks: DataFrame, channel_map: DataFrame, *names: str
) -> DataFrame:
    """Return all creation events on mapped booking pages with their `marketing_channel`, including duplicates."""
    return with_channel(creations(webhooks, "event_type_uri", *names), channel_map)
