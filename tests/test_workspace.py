from pathlib import Path
from unittest.mock import Mock

import pytest

from freshet.session import run_in_parallel
from freshet.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    temporary_steps,
)


def mock_cluster_session(conf):
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(
        mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "step"
    ).startswith("hdfs:///shared/step-")


def test_local_mode_sets_default_checkpoint_dir_when_unconfigured():
    checkpoint_dirs = [None]
    spark_context = Mock(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_paths = [
        new_scratch_path(Mock(conf={}, sparkContext=spark_context), "step")
        for _ in range(2)
    ]
    assert len(checkpoint_dirs) == len(set(scratch_paths)) == 2
    assert all(path.startswith(checkpoint_dirs[-1]) for path in scratch_paths)


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_cluster_session({}), "step")


def test_parallel_task_failure_does_not_cancel_other_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda x: results.append(1 / x), range(40))
    assert len(results) == 39


def test_temporary_steps_deletes_only_its_own_intermediates_and_keeps_result(spark):
    existing_df = materialize(spark.range(1))
    with temporary_steps(spark) as keep:
        intermediate_df = materialize(existing_df)
        result_df = keep(intermediate_df)
    assert [
        Path.from_uri(df.inputFiles()[0]).exists()
        for df in (existing_df, intermediate_df, result_df)
    ] == [True, False, True]
