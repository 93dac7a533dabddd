"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those hidden from Spark. Empty if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(("_", "."))
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def atomic_rename(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or directory to its final path. Never overwrites an existing path."""
    file_system, target = resolve_hadoop_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(resolve_hadoop_path(spark, draft)[1], target):
        raise (
            FileExistsError(path)
            if file_system.exists(target)
            else OSError(f"cannot create {path}")
        )


def write_text_atomically(spark: SparkSession, text: str, path: str) -> None:
    """Atomically create a small UTF-8 file."""
    staging_path = _new_staging_path(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    atomic_rename(spark, staging_path, path)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet directory and return a DataFrame that reads it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def publish_parquet_once(frame: DataFrame, path: str) -> bool:
    """Atomically create a Parquet directory. Return False if an earlier attempt already created it."""
    spark = frame.sparkSession
    staging_path = _new_staging_path(path)
    if exists(spark, path):
        return False
    frame.write.parquet(staging_path)
    atomic_rename(spark, staging_path, path)
    return True


def _new_staging_path(path: str) -> str:
    # Spark's readers skip names that start with an underscore.
    return f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
