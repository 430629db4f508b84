"""Spreadsheet-compatible CSV exports that round-trip through Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Spark's default formats would drop microseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting; Spark's defaults would escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_FORMATS,
}


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def export_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = 1_000_000,
    split_by: Sequence[str] = (),
) -> None:
    """Write `df` to a new directory as CSV files with headers, partitioned by the `split_by` columns.

    Nulls and empty strings are written as empty fields, and nested values as JSON. Multiline CSV files are not
    splittable on read, so `rows_per_file` limits their size.
    """
    flat_df = df.withColumns(
        {
            field.name: to_json(field.name, _TIME_FORMATS)
            for field in _get_nested_fields(df.schema)
        }
    )
    # Quote empty values in single-column exports; otherwise they become blank lines, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = flat_df.write.options(
        **_CSV_OPTIONS,
        emptyValue=empty_value,
        nullValue=empty_value,
        maxRecordsPerFile=rows_per_file,
    )
    writer.partitionBy(*split_by).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `export_csv`, failing on malformed records."""
    nested_fields = _get_nested_fields(schema)
    flat_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, flat_schema
    )
    return df.withColumns(
        {field.name: from_json(field.name, field.dataType) for field in nested_fields}
    )
