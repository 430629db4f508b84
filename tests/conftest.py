from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from bookyield.session import build_session, temporary_settings
from bookyield.sinks.warehouse import Warehouse
from tests import awkward
from tests.builders import write_inputs


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
        # On a local file system, the default manager spawns several processes per streaming checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def scanned(spark, monkeypatch) -> Iterator[list[str]]:
    """Record the path of each file scan in the physical plans executed during a test."""
    paths = []

    def record_scans(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plan = df._jdf.queryExecution().sparkPlan().toString()
            paths.extend(re.findall(r"FileScan .*? Location: .*?\[(.*?)\]", plan))
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): ("checkpoint", "collect", "count", "isEmpty"),
        DataFrameWriter: ("csv", "save"),
    }
    for cls, method_names in actions.items():
        for name in method_names:
            monkeypatch.setattr(cls, name, record_scans(getattr(cls, name)))
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield paths


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward.tables(seed=7)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, awkward_rows) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
