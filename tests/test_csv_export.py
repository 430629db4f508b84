"""Round-trip tests for CSV exports."""

import csv
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from bookyield.sinks.csv_files import export_csv, read_export
from tests.comparison import rows_of

EDGE_CASE_CHARS = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "🙂"]


def test_special_characters_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(EDGE_CASE_CHARS, repeat=length)
    ]
    values += ["first", "null", "x" * 50_000]
    df = spark.createDataFrame(pa.table({"first": values, "last": values[::-1]}))
    export_csv(df, str(tmp_path / "out"), rows_per_file=100)

    assert rows_of(read_export(spark, str(tmp_path / "out"), df.schema)) == rows_of(df)
    records = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (record["first"], record["last"]) for record in csv.DictReader(file)
            ]
    assert rows_of(records) == rows_of(df)


@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_nulls_and_empty_strings_read_as_null_without_dropping_rows(
    spark, tmp_path, columns
):
    df = spark.createDataFrame(pa.table(dict.fromkeys(columns, [None, "", " ", "a"])))
    export_csv(df, str(tmp_path / "out"))
    expected = [(value,) * len(columns) for value in (None, None, " ", "a")]
    assert rows_of(read_export(spark, str(tmp_path / "out"), df.schema)) == rows_of(
        expected
    )


def test_nested_values_are_exported_as_json(spark, tmp_path):
    df = spark.sql("""SELECT 1 AS id, array(named_struct('answer', 'a, b')) AS answers,
            TIMESTAMP '2025-03-01 10:00:00.000001' AS at""")
    export_csv(df, str(tmp_path / "out"))
    assert rows_of(read_export(spark, str(tmp_path / "out"), df.schema)) == rows_of(df)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(spark.range(1), str(tmp_path))
