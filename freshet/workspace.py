"""Shared scratch directory for intermediate tables and, by default, job output."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freshet.sinks.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "temporary_steps", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    Local mode falls back to a temporary directory; on a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and return a DataFrame that reads it back.

    The copy survives executor loss and allows column pruning. It also gives Spark accurate size
    statistics, which avoids shuffling a large table when the other side of a join can be broadcast.
    """
    return _write_intermediate(_scratch_folder.get(), rows, partition_by)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediate tables that this thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_write_intermediate, _scratch_folder.get())
    scratch_folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    token = _scratch_folder.set(scratch_folder)
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_folder.reset(token)
        scratch_folder.discard()


def _write_intermediate(
    steps: ScratchFolder | None, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    path = steps.path(steps.new_name()) if steps else new_scratch_path(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
