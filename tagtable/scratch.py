"""Scratch directories and materialized intermediate results on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tagtable import sizing
from tagtable.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_intermediate_dirs: ContextVar[list[str]] = ContextVar("passing_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtable-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tagtable/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, keeps generated ids stable, and gives later joins
    accurate size statistics. The directory is deleted when ``passing_steps`` or the application exits.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    materialized_df = files.write_parquet(frame, scratch_dir)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    _intermediate_dirs.get([]).append(scratch_dir)
    return materialized_df


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame before it is reused or its size is checked, unless its input is small."""
    return frame if sizing.is_small(frame) else materialize(frame)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame that a job returns, then delete the job's intermediate results."""
    outer_context = copy_context()
    with passing_steps(spark):
        return outer_context.run(materialize, job())


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created in this block. No DataFrame may outlive it."""
    scratch_dirs: list[str] = []
    token = _intermediate_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        for file_system, hadoop_path in (
            files.resolve_hadoop_path(spark, path) for path in scratch_dirs
        ):
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)
