"""Schema inference and drift detection for webhook documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    forall,
    lit,
    size,
    stack,
    when,
)

from bookyield.functions.times import utc_date
from bookyield.operators.json_paths import (
    explode_json_paths,
    allow_duplicate_json_keys,
    schema_fingerprint,
)
from bookyield.sources.webhooks import documents


def infer_schema(files: DataFrame) -> DataFrame:
    """Return each leaf path in the well-formed landing `files` with the narrowest type that fits all its values.

    A path is traversed only if its values are all objects or all arrays. Unlike `spark.read.json`, this
    handles keys that differ only in case and ignores files that are not a single JSON object.
    """

    def has_only_kinds(*kinds: str) -> Column:
        return (size("kinds") > 0) & forall("kinds", lambda kind: kind.isin(*kinds))

    with allow_duplicate_json_keys(files.sparkSession):
        examples = (
            documents(files.select(col("content").alias("raw_json")))
            .groupBy(schema_fingerprint(col("raw_json"), enter_lists=True))
            .agg(any_value("raw_json").alias("example"))
            .select("example")
        )
        paths = explode_json_paths(examples, "example", enter_lists=True)
    leaves = (
        paths.groupBy("field_path")
        .agg(
            array_remove(collect_set("kind"), "null").alias("kinds"),
            F.min("ancestors").alias("ancestors"),
        )
        .filter(~has_only_kinds("object") & ~has_only_kinds("list"))
    )
    leaf_descendants = leaves.select(
        "field_path", explode("ancestors").alias("ancestor")
    ).join(leaves.select(col("field_path").alias("ancestor")), "ancestor")
    data_type = (
        when(has_only_kinds("boolean"), "boolean")
        .when(has_only_kinds("integer"), "bigint")
        .when(has_only_kinds("integer", "fraction"), "double")
        .otherwise("string")
    )
    return leaves.join(leaf_descendants, "field_path", "left_anti").select(
        "field_path", data_type.alias("data_type")
    )


def summarize_document_schemas(raw_webhooks: DataFrame) -> DataFrame:
    """Return an example, the distinct file count, and the first and last seen dates per schema fingerprint.

    Each document is stacked into two rows: one with only the file name, for the distinct count, and one with only
    the JSON. Partial aggregation collapses the latter, so only one document per fingerprint and task is shuffled.
    """
    name_or_text = stack(
        lit(2), col("source_file"), lit(None), lit(None), col("raw_json")
    )
    return (
        documents(raw_webhooks, "created_at")
        .withColumns(
            {
                "shape": schema_fingerprint(col("raw_json"), enter_lists=False),
                "day": utc_date(col("created_at")),
            }
        )
        .select("shape", "day", name_or_text.alias("file", "example"))
        .groupBy("shape", "file")
        .agg(any_value("example").alias("example"), F.min("day").alias("day"))
        .groupBy("shape")
        .agg(
            any_value("example", ignoreNulls=True).alias("example"),
            count("file").alias("documents"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )


def detect_schema_drift(raw_webhooks: DataFrame) -> DataFrame:
    """Return first and last seen dates per field path and JSON type. Multiple types for a path indicate drift."""
    kind = when(col("kind").isin("integer", "fraction"), "number").otherwise(
        col("kind")
    )
    with allow_duplicate_json_keys(raw_webhooks.sparkSession):
        paths = explode_json_paths(
            summarize_document_schemas(raw_webhooks), "example", enter_lists=False
        )
    return (
        paths.withColumn("json_kind", kind)
        # Keys containing dots can produce duplicate paths within a document.
        .dropDuplicates(["shape", "field_path", "json_kind"])
        .groupBy("field_path", "json_kind")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
