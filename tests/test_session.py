"""Tests for the shared checkpoint directory and Spark session configuration."""

import pytest

from bookyield.session import (
    CHECKPOINT_DIR_SETTING,
    use_default_settings,
    expected_cores,
    new_scratch_path,
    get_checkpoint_dir,
)


@pytest.fixture
def cluster_session(spark, monkeypatch):
    """Patch the session to simulate a YARN cluster with no checkpoint directory configured."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    return spark


def test_scratch_paths_use_configured_checkpoint_dir(cluster_session, monkeypatch):
    monkeypatch.setattr(
        cluster_session.conf, "get", {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}.get
    )
    first, second = (new_scratch_path(cluster_session, "export") for _ in range(2))
    assert first.startswith("hdfs:///shared/export-") and first != second


def test_cluster_does_not_fall_back_to_local_checkpoint_dir(cluster_session):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)


def test_expected_cores_is_not_limited_to_initial_cluster_size(cluster_session):
    assert expected_cores(cluster_session) >= 200


def test_default_settings_preserve_session_values_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with use_default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
