"""Tests for shared storage and versioned directories."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallframe import storage
from tallframe.limits import Limits


def mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_storage_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_storage_path(
        spark, "anything"
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = mock_session_without_checkpoints("yarn", "hdfs:///shared")
    storage.get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_session_without_checkpoints("yarn", None))


def test_write_small_file_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    storage.write_small_file(spark, path, "é")
    with pytest.raises(FileExistsError):
        storage.write_small_file(spark, path, "other")
    assert storage.read_small_file(spark, path) == "é"


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    def fail_during_write(version_dir):
        Path(version_dir).mkdir()
        raise OSError

    versions = storage.VersionedDirectory(spark, str(tmp_path))
    assert versions.latest() is None
    versions.publish(9, Mock())
    with pytest.raises(OSError):
        versions.publish(10, fail_during_write)
    assert versions.latest().number == 9
    versions.publish(10, Mock())
    assert versions.latest().number == 10


def test_retention_only_deletes_versions_from_same_run(spark, tmp_path):
    storage.VersionedDirectory(spark, str(tmp_path)).publish(0, Mock())
    versions = storage.VersionedDirectory(spark, str(tmp_path), retained=2)
    for version in range(1, 5):
        versions.publish(version, Mock())
    assert sorted(path.name.split("-")[1] for path in tmp_path.iterdir()) == [
        "0",
        "3",
        "4",
    ]


def test_task_count_scales_with_row_count_beyond_core_count():
    limits = Limits(
        task_rows=1_000_000, broadcast_values=0, cores=8, shuffle_partitions=8
    )
    assert [limits.tasks_for(n_rows) for n_rows in (0, 100, 10**6, 10**11)] == [
        1,
        1,
        8,
        100_000,
    ]
