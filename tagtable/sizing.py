"""Input size heuristics for broadcast joins and partition counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = "spark.tagtable.smallInputBytes"
ROWS_PER_BLOCK = "spark.tagtable.rowsPerBlock"
BYTES_PER_TASK = "spark.tagtable.bytesPerTask"
MEMORY_PER_TASK = "spark.tagtable.memoryPerTask"

DEFAULTS = {
    SMALL_INPUT_BYTES: 8 * 2**20,
    ROWS_PER_BLOCK: 20_000,
    BYTES_PER_TASK: 64 * 2**20,
    MEMORY_PER_TASK: 256 * 2**20,
}

MIN_BYTES_PER_TASK = 256 * 2**10
MAX_TASKS = 2**16

_UNKNOWN_SIZE = 2**62


def get_setting(spark: SparkSession, name: str) -> int:
    """Return one of this library's session settings, or its default if unset."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def get_input_bytes(*frames: DataFrame) -> int | None:
    """Return the total on-disk size of the DataFrames' sources, or None if any size is unknown.

    This uses the file sizes that Spark has already listed, not an estimate of the output, and triggers no job.
    """
    sizes = _get_source_sizes(frames)
    return None if None in sizes else sum(sizes)


def is_small(frame: DataFrame) -> bool:
    """Return whether a DataFrame's total input is small enough for a single task or a broadcast."""
    input_bytes = get_input_bytes(frame)
    return input_bytes is not None and input_bytes <= get_setting(
        frame.sparkSession, SMALL_INPUT_BYTES
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise leave the DataFrame to a shuffle join."""
    return frame.hint("broadcast") if is_small(frame) else frame


def task_count(*frames: DataFrame, at_least_if_unknown: int | None = None) -> int:
    """Return a partition count that uses the cluster's cores and keeps partition sizes bounded.

    If any source size is unknown, the count is at least ``at_least_if_unknown`` (by default, the number of cores).
    """
    spark = frames[0].sparkSession
    sizes = _get_source_sizes(frames)
    num_cores = spark.sparkContext.defaultParallelism
    known_bytes = sum(filter(None, sizes))
    min_tasks = (at_least_if_unknown or num_cores) if None in sizes else 1
    parallelism = min(num_cores, math.ceil(known_bytes / MIN_BYTES_PER_TASK))
    return min(
        MAX_TASKS,
        max(
            min_tasks,
            parallelism,
            math.ceil(known_bytes / get_setting(spark, BYTES_PER_TASK)),
        ),
    )


def repartition_across_cores(frame: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    The partition count is explicit because adaptive query execution (AQE) sees only the small input and would
    otherwise coalesce the partitions.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(num_cores, task_count(frame)), *columns)


def repartition_by_size(frame: DataFrame, *keys: str, growth: int) -> DataFrame:
    """Repartition by ``keys`` for a sort or aggregation that needs about ``growth`` bytes of memory per on-disk byte.

    Spark's default partition count does not scale with the input, and AQE sees only compressed sizes, so per-task
    memory would grow with the data. Spark chooses the count only when one task per core is enough.
    """
    spark = frame.sparkSession
    sizes = _get_source_sizes([frame])
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        MAX_TASKS,
        math.ceil(
            growth * sum(filter(None, sizes)) / get_setting(spark, MEMORY_PER_TASK)
        ),
    )
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return frame.repartition(*keys)
    return frame.repartition(
        max(num_tasks, shuffle_partitions) if None in sizes else num_tasks, *keys
    )


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input, which Spark reads in a single task, before expensive per-row work.

    Key skew is harmless at this size, so partitioning by ``keys`` is safe and avoids a shuffle in a later aggregation.
    """
    num_tasks = task_count(frame)
    return (
        frame.repartition(num_tasks, *keys)
        if num_tasks > 1 and is_small(frame)
        else frame
    )


def _get_source_sizes(frames: Sequence[DataFrame]) -> list[int | None]:
    sizes = []
    for frame in frames:
        leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
        sizes += [
            int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
            for i in range(leaf_nodes.size())
        ]
    return [size if size < _UNKNOWN_SIZE else None for size in sizes]
