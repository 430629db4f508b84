"""Extract field paths and value types from arbitrarily nested JSON objects."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from bookyield.functions.parsing import as_variant, json_kind
from bookyield.operators.reuse import materialize
from bookyield.session import temporary_settings


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate keys in variants. They are valid JSON; as in `from_json`, the last value is used.

    Define and evaluate variants inside this context, or objects with duplicate keys are treated as malformed.
    """
    return temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def _children(enter_lists: bool) -> Column:
    """Return (field_path, value) structs for the direct children of the `value` column."""

    def build_child(path: Column, value: Column) -> Column:
        return struct(path.alias("field_path"), value.alias("value"))

    object_fields = transform(
        map_entries(col("value").try_cast("map<string,variant>")),
        lambda entry: build_child(
            concat_ws(".", "field_path", entry["key"]), entry["value"]
        ),
    )
    array_elements = transform(
        col("value").try_cast("array<variant>"),
        lambda element: build_child(concat("field_path", lit("[]")), element),
    )
    return coalesce(object_fields, array_elements) if enter_lists else object_fields


def schema_fingerprint(json_text: Column, enter_lists: bool) -> Column:
    """Return a hash that matches only for JSON objects with the same field paths and value types.

    Billions of documents share a few schemas, so `explode_json_paths` needs only one sample of each.
    """
    # Spark's schema string cannot distinguish an empty array from an array of nulls, so hash the latter's text too.
    null_array_text = when(lit(enter_lists) & json_text.rlike(r"\[\s*null"), json_text)
    return unhex(
        sha2(
            concat_ws(" ", schema_of_variant(as_variant(json_text)), null_array_text),
            256,
        )
    )


def explode_json_paths(df: DataFrame, json_column: str, enter_lists: bool) -> DataFrame:
    """Explode the JSON object in `json_column` into one (field_path, ancestors, kind) row per nested value.

    `df` is evaluated once, followed by one small pass per nesting level.
    """
    other_columns = [name for name in df.columns if name != json_column]
    containers = df.select(
        *other_columns,
        array().cast("array<string>").alias("ancestors"),
        lit(None).cast("string").alias("field_path"),
        as_variant(col(json_column)).alias("value"),
    )
    ancestors = array_compact(array_append("ancestors", col("field_path"))).alias(
        "ancestors"
    )
    is_container = (
        col("kind").isin("object", "list") if enter_lists else col("kind") == "object"
    )
    levels = []
    while not levels or not containers.isEmpty():
        children = containers.select(
            *other_columns, ancestors, inline(_children(enter_lists))
        )
        level = materialize(children.withColumn("kind", json_kind(col("value"))))
        levels.append(level.drop("value"))
        containers = level.filter(is_container)
    return reduce(DataFrame.union, levels)
