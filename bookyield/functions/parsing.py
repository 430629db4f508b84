"""Strict JSON parsing that parses a valid document exactly once.

On its own, `from_json` is too permissive for an audit trail: it ignores text after the first value and
returns partial rows for malformed documents. These expressions accept a string only if it is exactly one
JSON value, and a type mismatch nulls only the affected field.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# JSON string and number literals. Possessive quantifiers avoid stack overflows on long input.
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}
_STRUCT_ARRAY_PATTERN = re.compile(r"array<struct<[^<>]*>>")
# Marks both ends of the envelope around the input. Randomized per process so that stored data cannot spoof it.
_SENTINEL = f"m{uuid.uuid4().hex[-15:]}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often `func` references it."""
    return get(transform(array(value), func), 0)


def _build_sentinel(schema: str) -> tuple[str, Callable[[Column], Column]]:
    """Return JSON matching the DDL schema with the sentinel in its first leaf, and a function to extract it."""
    if schema.startswith("array<"):
        element_json, get_sentinel = _build_sentinel(schema.removeprefix("array<"))
        return f"[{element_json}]", lambda value: get_sentinel(get(value, 0))
    if first_field := re.match(r"struct<(\w+):", schema):
        field_json, get_sentinel = _build_sentinel(schema[first_field.end() :])
        return f'{{"{first_field[1]}":{field_json}}}', lambda value: get_sentinel(
            value[first_field[1]]
        )
    if not schema.startswith("string"):
        raise ValueError("The first leaf of a schema must be a string.")
    return f'"{_SENTINEL}"', lambda value: value


def _parse_strict(text: Column, schema: str, allow_wrong_types: bool = True) -> Column:
    """Parse `text` as the first of two array elements, with a sentinel as the second to detect trailing content."""
    sentinel_json, get_sentinel = _build_sentinel(schema)

    def unwrap(envelope: Column) -> Column:
        items = envelope[_SENTINEL]
        corrupt_record = envelope["suspect"]
        reached_end = (size(items) == 2) & (get_sentinel(get(items, 1)) == _SENTINEL)
        is_valid = corrupt_record.isNull()
        if allow_wrong_types:
            # Spark flags both type mismatches and syntax errors as corrupt, so reparse without types to check syntax.
            is_valid |= from_json(
                corrupt_record, "suspect string", _STRICT_JSON_OPTIONS
            )["suspect"].isNull()
        return when(reached_end & is_valid, get(items, 0))

    envelope_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return evaluate_once(
        from_json(
            envelope_json,
            f"{_SENTINEL} array<{schema}>, suspect string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _parse_elements(
    text: Column, extract_elements: Callable[[Column], Column], element_schema: str
) -> Column:
    """Parse each JSON string from `extract_elements` as the DDL type `element_schema`; non-objects become null.

    Once extracted, a string containing serialized JSON looks the same as a real object. To tell them apart, the
    array is also parsed with a space after each opening brace: strings keep it, while reserialized objects drop it.
    """
    padded_text = regexp_replace(text, r"\{|\\u007[bB]", "$0 ")
    return zip_with(
        extract_elements(text),
        extract_elements(padded_text),
        lambda raw, padded: when(
            padded.rlike(r"^\{\S"), _parse_strict(raw, element_schema)
        ),
    )


def _iter_array_fields(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield the path and DDL element type of each array field in a nested type."""
    if isinstance(data_type, ArrayType):
        yield path, data_type.elementType.simpleString()
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_array_fields(field.dataType, (*path, field.name))


def parse_object(text: Column, schema: str) -> Column:
    """Parse `text` as the DDL struct type `schema`, returning null unless it is exactly one JSON object.

    String fields accept numbers, booleans and objects as compact JSON. Arrays hold flat structs, and non-object
    elements become null. Spark would null the entire array, so the rare document with a type mismatch
    falls back to parsing each element separately with the same parser.
    """
    relaxed_schema = _STRUCT_ARRAY_PATTERN.sub("array<string>", schema)
    if relaxed_schema == schema:
        return _parse_strict(text, schema)

    def reparse_array_field(
        document: Column, array_field: tuple[tuple[str, ...], str]
    ) -> Column:
        path, element_schema = array_field

        def extract_elements(source: Column) -> Column:
            return reduce(Column.getField, path, _parse_strict(source, relaxed_schema))

        return evaluate_once(
            document,
            lambda parsed: parsed.withField(
                ".".join(path), _parse_elements(text, extract_elements, element_schema)
            ),
        )

    fallback = reduce(
        reparse_array_field,
        _iter_array_fields(DataType.fromDDL(schema)),
        _parse_strict(text, relaxed_schema),
    )
    return coalesce(_parse_strict(text, schema, allow_wrong_types=False), fallback)


def parse_list(text: Column, element_schema: str) -> Column:
    """Parse a JSON array of the DDL type `element_schema`, treating a single object as a one-element array.

    Spark rejects the entire array if an element has the wrong type. Only those arrays are reparsed element
    by element, with null for the mismatched elements.
    """
    singleton_array = evaluate_once(
        _parse_strict(text, element_schema),
        lambda value: when(value.isNotNull(), array(value)),
    )
    parsed_array = _parse_strict(text, f"array<{element_schema}>")
    fallback = _parse_elements(
        text, lambda source: _parse_strict(source, "array<string>"), element_schema
    )
    return when(text.rlike(r"^\s*\{"), singleton_array).otherwise(
        coalesce(parsed_array, fallback)
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse each document for every field the filter references.
    """
    return explode(array(value))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: object, list, string, boolean, null, integer or fraction."""

    def to_json_type(spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type == "BIGINT", "integer")
            .when(spark_type.isNull() | (spark_type == "VOID"), "null")
            .when(spark_type.startswith("OBJECT"), "object")
            .when(spark_type.startswith("ARRAY"), "list")
            .otherwise("fraction")
        )

    return evaluate_once(schema_of_variant(value), to_json_type)


def as_variant(text: Column) -> Column:
    """Parse JSON as a variant for `json_kind`, truncating integers too long for a bigint so they stay integers."""
    return try_parse_json(
        regexp_replace(text, rf"({JSON_STRING_PATTERN})|(\d{{18}})\d++", "$1$2")
    )
