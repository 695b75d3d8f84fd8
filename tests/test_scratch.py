"""Check that intermediate data is written to the shared checkpoint directory, never to a cluster's local disks."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from courtcast.session import run_concurrently
from courtcast.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support import scratch_folders


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": configured_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoints("yarn", None))


def test_configured_checkpoint_dir_is_set_on_spark_context():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_remove_deletes_only_its_own_directory(spark):
    other_df = materialize(spark.range(3))
    scratch = Scratch(spark, "test")
    (file,) = scratch.write(spark.range(1, numPartitions=1)).inputFiles()
    scratch_dir = Path(file.removeprefix("file:")).parents[1]
    assert scratch_dir.parent == Path(get_checkpoint_dir(spark).removeprefix("file:"))
    scratch.remove()
    assert not scratch_dir.exists()
    assert other_df.count() == 3


def test_scope_cleans_up_unretained_tables_across_threads(spark):
    initial_dirs = scratch_folders(spark)
    with scratch_scope() as retain:
        dfs = run_concurrently(spark, [lambda: materialize(spark.range(2))] * 2)
        result_df = retain(dfs[0].union(dfs[1]))
        assert len(scratch_folders(spark) - initial_dirs) == 3
    assert len(scratch_folders(spark) - initial_dirs) == 1
    assert result_df.count() == 4


def test_failed_scope_cleans_up_tables_retained_by_nested_scopes(spark):
    initial_dirs = scratch_folders(spark)
    with pytest.raises(KeyError), scratch_scope():
        with scratch_scope() as retain:
            retain(spark.range(1))
        raise KeyError
    assert scratch_folders(spark) == initial_dirs
