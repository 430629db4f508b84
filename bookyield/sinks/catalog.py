"""Catalog registration for warehouse tables. The tables are external, so the catalog does not manage their files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _get_table_location(spark: SparkSession, name: str) -> str:
    [(metadata_json,)] = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()
    return json.loads(metadata_json).get("location", "")


def set_table_location(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    file_format: str,
    partition_by: Sequence[str],
) -> None:
    """Point table `name` at the files currently in `location`, a `<database>/<table>/<version>` directory.

    The database and table are created if missing. An existing table is repointed atomically, or recreated if it is
    partitioned or its schema has changed. Raises ValueError if an existing table is located outside the table
    directory, since it is not owned by this warehouse.
    """
    schema_ddl = schema.toDDL()
    table_dir = dirname(location)
    if spark.catalog.tableExists(name):
        if dirname(_get_table_location(spark, name)) != table_dir:
            raise ValueError(
                f"The catalog already has a table {name} outside {table_dir}."
            )
        if not partition_by and spark.table(name).schema.toDDL() == schema_ddl:
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": location})
            return
        spark.sql(f"DROP TABLE {name}")

    database = name.rpartition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
        {"path": dirname(table_dir)},
    )
    layout = (
        f"PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {file_format} {layout} LOCATION :path",
        {"path": location},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
