"""Tests for scratch storage and concurrent step execution."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from starloom import workspace
from starloom.sources import jdbc


def mock_unconfigured_session(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = workspace.materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_cleanup_removes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        (uri,) = workspace.materialize(
            spark.range(3).coalesce(1), "numbers"
        ).inputFiles()
        return Path(urlsplit(uri).path)

    existing_path = write_scratch_file()
    with pytest.raises(ZeroDivisionError), workspace.tidy_scratch():
        outer_paths = [
            write_scratch_file(),
            *workspace.run_concurrently(spark, write_scratch_file),
        ]
        with workspace.tidy_scratch():
            inner_path = write_scratch_file()
        assert all(path.exists() for path in outer_paths) and not inner_path.exists()
        raise ZeroDivisionError
    assert existing_path.exists() and not any(path.exists() for path in outer_paths)


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_unconfigured_session("local[8]")
    workspace.shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


@pytest.mark.parametrize(
    "needs_sharing", [workspace.shared_folder, jdbc.configured_database]
)
def test_cluster_session_does_not_fall_back_to_local_storage(needs_sharing):
    with pytest.raises(RuntimeError, match="all executors"):
        needs_sharing(mock_unconfigured_session("yarn"))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    steps = (lambda: 1 / 0, lambda: results.append(spark.range(2).count()))
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, *steps)
    assert results == [2]
