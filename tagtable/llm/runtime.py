"""Spark session support for the corpus operators: code distribution, Arrow batch limits and compact checkpoints."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tagtable
from tagtable import scratch
from tagtable.session import session_settings
from tagtable.sources import files

# Tasks allocate several word-level arrays per batch, so memory use depends on the batch's byte size, not its row count.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_prepared_applications: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, and limit Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId in _prepared_applications:
        return
    path = f"{scratch.new_scratch_path(spark, 'code')}.zip"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(_zip_library())
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    context.addPyFile(files.qualify_path(spark, path))
    _prepared_applications.add(context.applicationId)


def write_checkpoint(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss.

    The shuffle files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return scratch.materialize(df)


def write_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``job`` like ``write_checkpoint``, then delete the job's intermediate checkpoints."""
    with session_settings(spark, _STEP_SETTINGS):
        return scratch.materialize_result(spark, job)


def _zip_library() -> bytes:
    package_dir = Path(tagtable.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()
