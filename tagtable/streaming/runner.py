"""Shared streaming utilities: file sources, exactly-once publishing and deduplication."""

import json
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from tagtable.functions.times import interval_text
from tagtable.scratch import passing_steps
from tagtable.session import session_settings
from tagtable.sources import files
from tagtable.store import KeyedTable

# Defaults that the session config can override. RocksDB keeps state on disk, so state can exceed executor memory.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# This setting is fixed when a stream first starts; adaptive query execution cannot change it later.
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

Progress = Mapping[str, int]


def read_parquet_stream(spark: SparkSession, input_path: str, schema: str) -> DataFrame:
    """Stream records from Parquet files in ``input_path`` and its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_path)
    )


def read_text_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream lines from text files in ``input_path`` and its subfolders."""
    return spark.readStream.option("recursiveFileLookup", True).text(input_path)


def deduplicate_stream(
    records: DataFrame, id_column: str, time_column: str, max_lateness: timedelta | None
) -> DataFrame:
    """Emit one record per ``id_column`` value, in the micro-batch where that ID first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not overload
    one task. A record is new if all its occurrences are in a single batch. With ``max_lateness``, a watermark evicts
    old state and drops late records; without it, nothing expires and the state keeps one entry per ID.
    """
    key = [id_column]
    if max_lateness is not None:
        records, key = records.withWatermark(
            time_column, interval_text(max_lateness)
        ), [id_column, time_column]
    first_values = (
        first(name).alias(name) for name in records.columns if name not in key
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    aggregated = (
        records.withColumn("_batch_time", current_timestamp())
        .groupBy(key)
        .agg(is_new, *first_values)
    )
    return aggregated.where("_is_new").select(records.columns)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, stream_id, batch_id)`` for each micro-batch. A batch may be replayed after a failure.

    The stream ID comes from the checkpoint, so batch IDs from a new checkpoint are never confused with earlier ones.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_steps(spark):
            handler(
                batch_df,
                json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"],
                batch_id,
            )

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": interval_text(every)}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts.
    with session_settings(spark, _get_missing_state_config(spark)):
        return writer.option("checkpointLocation", checkpoint).start()


def start_publishing(
    stream: DataFrame,
    table: KeyedTable,
    publish_fn: Callable[[DataFrame, Progress], object],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Publish each micro-batch to a table exactly once. ``publish_fn`` must record the given progress in its commit."""

    def publish_once(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        if batch_id > table.version().progress.get(stream_id, -1):
            publish_fn(batch_df, {stream_id: batch_id})
        else:
            _advance_state(batch_df)

    return start_foreach_batch(stream, publish_once, checkpoint, every)


def append_batch_idempotently(
    batch_df: DataFrame, folder: str, stream_id: str, batch_id: int
) -> None:
    """Write a micro-batch to its own subfolder, unless a previous attempt already wrote it."""
    if not files.publish_parquet_once(
        batch_df, f"{folder}/{stream_id}-{batch_id:010d}"
    ):
        _advance_state(batch_df)


def read_appended_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches appended to a folder, or return an empty DataFrame if there are none yet."""
    if not files.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def _advance_state(batch_df: DataFrame) -> None:
    """Evaluate an already written batch with the no-op sink; otherwise the streaming state would not advance."""
    batch_df.write.format("noop").mode("append").save()


def _get_missing_state_config(spark: SparkSession) -> dict[str, object]:
    defaults = {
        **STATE_STORE_CONFIG,
        SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
