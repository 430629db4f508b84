"""Recover fields from truncated or array-wrapped webhook files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from bookyield.functions.parsing import (
    JSON_STRING_PATTERN,
    pushdown_barrier,
    json_kind,
    evaluate_once,
    parse_object,
)
from bookyield.operators.json_paths import allow_duplicate_json_keys
from bookyield.operators.keys import deduplicate_by_key, skew_safe_join, filter_by_keys
from bookyield.operators.reuse import materialize
from bookyield.sinks import layout
from bookyield.sinks.warehouse import Warehouse
from bookyield.sources.webhooks import FIELDS, with_channel, with_fields

# Maps each output column to its source webhook field.
_RECOVERED_FIELDS = {
    "event": "webhook_event_type",
    "created_at": "webhook_received_at",
    "invitee_uri": "invitee_uri",
    "invitee_email": "invitee_email",
    "cancel_url": "cancel_url",
    "event_start_time": "event_start_time",
}
# Both fields appear early in the document, so they identify the event even in a heavily truncated file.
_EVENT_KEY = ["event", "cancel_url"]

_ARRAY_WRAPPER_PATTERN = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_BEFORE_UNTERMINATED_STRING_PATTERN = rf'^(?:[^"]++|{JSON_STRING_PATTERN})*+'
_UNTERMINATED_STRING_PATTERN = r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(?:\\(?:u\p{XDigit}{0,3})?)?\z'
# Suffixes for JSON truncated after a value, before a value or mid-number, after a key, or before a key.
_REPAIR_SUFFIXES = ["", "0", ":0", '"":0']
# Replacements for an unterminated string: a value, or a key-value pair.
_PLACEHOLDERS = ["[]", '"":0']
_LITERALS = ["true", "false", "null"]


def _is_object(text: Column) -> Column:
    return parse_object(text, "struct<event:string>").isNotNull()


def _closing_brackets(text: Column) -> Column:
    """Return the closing brackets that balance `text`, which must not contain an unterminated string."""

    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = concat(translate(bracket, "{[", "}]"), stack)
        return when(bracket.isin("{", "["), pushed).otherwise(substr(stack, lit(2)))

    return aggregate(
        split(regexp_replace(text, rf'{JSON_STRING_PATTERN}|[^"\[\]{{}}]++', ""), ""),
        lit(""),
        update_stack,
    )


def _repair_truncated_json(text: Column) -> Column:
    """Repair a truncated JSON object, keeping all complete strings. Return null if `text` is not a valid prefix.

    Tries each candidate suffix and returns the first result that parses. No suffix introduces a string value.
    """

    def complete_prefix(prefix: Column) -> Column:
        remainder = substr(text, length(prefix) + 1)
        partial_literal = regexp_extract(right(prefix, lit(5)), r"[a-z]*\z", 0)
        literal_suffixes = transform(
            lit(_LITERALS), lambda literal: substr(literal, length(partial_literal) + 1)
        )
        suffixes = when(
            remainder == "", concat(lit(_REPAIR_SUFFIXES), literal_suffixes)
        ).when(remainder.rlike(_UNTERMINATED_STRING_PATTERN), lit(_PLACEHOLDERS))
        candidates = evaluate_once(
            _closing_brackets(prefix),
            lambda brackets: transform(
                suffixes, lambda suffix: concat(prefix, suffix, brackets)
            ),
        )
        return get(F.filter(candidates, _is_object), 0)

    return evaluate_once(
        regexp_extract(text, _BEFORE_UNTERMINATED_STRING_PATTERN, 0), complete_prefix
    )


def _recover_fields(malformed_files: DataFrame) -> DataFrame:
    """Classify each malformed file's `damage` and extract the fields that are complete JSON strings."""

    def extract_string(field: str) -> Column:
        value = try_variant_get("document", f"$.{FIELDS[field].path}", "variant")
        return when(json_kind(value) == "string", value.cast("string"))

    text = col("raw_json")
    unwrapped = evaluate_once(
        regexp_extract(text, _ARRAY_WRAPPER_PATTERN, 1),
        lambda inner: when(_is_object(inner), inner),
    )
    damage_type = (
        when(isnotnull("unwrapped"), "wrapped")
        .when(isnotnull("completed"), "cut")
        .otherwise("unusable")
    )
    field_mapping = _RECOVERED_FIELDS | {"event_type_uri": "event_type_uri"}
    fields = (
        extract_string(field).alias(name) for name, field in field_mapping.items()
    )
    return (
        malformed_files.withColumns(
            {"unwrapped": unwrapped, "completed": _repair_truncated_json(text)}
        )
        .withColumn(
            "document",
            pushdown_barrier(try_parse_json(coalesce("unwrapped", "completed"))),
        )
        .select("source_file", "account_id", damage_type.alias("damage"), *fields)
    )


def salvage_webhooks(
    warehouse: Warehouse, raw_webhooks: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Create or replace the table of fields recovered from malformed files and return it. No values are imputed.

    `has_intact_copy` is true if a well-formed document reports the same event. Otherwise the booking is missing
    from silver and its webhook should be replayed.
    """
    parsed = with_fields(raw_webhooks, "webhook_event_type", "cancel_url")
    malformed_record = when(
        ~col("well_formed"), struct("source_file", "account_id", "raw_json")
    )
    files = materialize(
        parsed.select(
            col("webhook_event_type").alias("event"),
            "cancel_url",
            malformed_record.alias("file"),
        )
    )
    malformed_files = deduplicate_by_key(
        files.filter(isnotnull("file")).select("file.*"), ["source_file"]
    )
    with allow_duplicate_json_keys(warehouse.spark):
        recovered = materialize(
            with_channel(_recover_fields(malformed_files), channel_map, "left")
        )

    intact_keys = filter_by_keys(
        files.select(*_EVENT_KEY), recovered.select(*_EVENT_KEY)
    ).distinct()
    joined = skew_safe_join(
        recovered, intact_keys.withColumn("intact", lit(True)), _EVENT_KEY, "left"
    )
    columns = (
        "source_file",
        "account_id",
        "damage",
        *_RECOVERED_FIELDS,
        "marketing_channel",
    )
    table = warehouse.table(layout.SALVAGED_WEBHOOKS)
    table.replace(joined.select(*columns, isnotnull("intact").alias("has_intact_copy")))
    return table.read()
