"""Restore archived records to their original file formats, so that file-based jobs can replay historical data.

Records are written unmodified. A large run or list is split into multiple files, written in parallel.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from tagtable import sizing
from tagtable.sources import files

DELIVERY_BATCH = "delivery"

Writer = Callable[..., None]


def write_records(records: DataFrame, folder: str, *partition_by: str) -> None:
    """Write records as Parquet files."""
    records.write.partitionBy(*partition_by).parquet(folder)


def write_lines(lines: DataFrame, folder: str, *partition_by: str) -> None:
    """Write the ``line`` column as UTF-8 text files."""
    lines.select("line", *partition_by).write.partitionBy(*partition_by).text(folder)


def write_id_lists(lines: DataFrame, folder: str, *partition_by: str) -> None:
    """Write id lists as text files, with one directory per list."""
    write_lines(lines, folder, *partition_by, "list_name")


def restore_runs(
    runs: DataFrame, records: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Write each run's Parquet records or JSON lines, and return the runs with their new paths.

    Parquet records retain the ``seq`` column. Text lines cannot, so they are written in ``seq`` order.
    """
    spark = runs.sparkSession
    write_records(records, f"{folder}/parquet", "run_id")
    write_lines(_sort_by_delivery_order(lines), f"{folder}/json", "run_id")
    feed_format = when(col("is_json"), "json").otherwise("parquet")
    restored_df = runs.withColumn(
        "feed_path",
        format_string("%s/%s/run_id=%d", lit(folder), feed_format, "run_id"),
    )
    # A run without records was delivered as an empty feed, which is not the same as a missing one.
    for run in restored_df.select("feed_path", "is_json").toLocalIterator():
        if not files.exists(spark, run.feed_path):
            writer, source_df = (
                (write_lines, lines) if run.is_json else (write_records, records)
            )
            writer(source_df.limit(0), run.feed_path)
    return restored_df


def replay_in_batches(
    df: DataFrame,
    num_batches: int,
    input_dir: str,
    writer: Writer,
    batch_col: Column | None = None,
) -> Iterator[int]:
    """Replay archived rows into a streaming job's input directory in ``num_batches`` batches, one per iteration.

    ``batch_col`` gives each row's zero-based batch id. The default is round-robin, which separates chronologically
    adjacent rows and duplicates. Each batch appears atomically as a subdirectory; empty batches are skipped.
    """
    spark = df.sparkSession
    staging_dir = f"{input_dir}-waiting"
    if batch_col is None:
        batch_col = pmod(monotonically_increasing_id(), lit(num_batches))
    writer(df.withColumn(DELIVERY_BATCH, batch_col), staging_dir, DELIVERY_BATCH)
    for batch_id in range(num_batches):
        if files.exists(spark, f"{staging_dir}/{DELIVERY_BATCH}={batch_id}"):
            files.atomic_rename(
                spark,
                f"{staging_dir}/{DELIVERY_BATCH}={batch_id}",
                f"{input_dir}/{batch_id:05d}",
            )
            yield batch_id


def assign_batches_by_range(df: DataFrame, column: str, num_batches: int) -> Column:
    """Assign batch ids by quantile range of a numeric column. Rows on a boundary alternate between its two sides."""
    bounds = df.approxQuantile(
        column, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    is_deferred = monotonically_increasing_id() % 2 == 1
    past_bound_flags = (
        (col(column) > bound) | ((col(column) == bound) & is_deferred)
        for bound in bounds
    )
    return sum((flag.cast("int") for flag in past_bound_flags), lit(0))


def _sort_by_delivery_order(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows so that file name order matches ``seq`` order within each run."""
    return df.repartitionByRange(
        sizing.task_count(df), "run_id", "seq"
    ).sortWithinPartitions("run_id", "seq")
