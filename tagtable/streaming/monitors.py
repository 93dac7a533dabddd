"""Windowed monitoring metrics for feeds, lookups and connection pools.

Each micro-batch idempotently appends partial aggregates to an output folder, and these are merged on read. A batch's
cost therefore scales with its size regardless of history length, and a late row simply contributes to an earlier
window. Filters on a window's grouping keys are pushed down to the Parquet scan.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stack,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tagtable.analytics.telemetry import (
    SAMPLE_PERIOD,
    host_name,
    latency_aggregates,
    latest_sample,
    request_outcomes,
)
from tagtable.functions.ids import is_valid_id
from tagtable.functions.times import interval_text, is_within
from tagtable.operators.feeds import join_run_metadata
from tagtable.operators.ordering import OrderedGroups
from tagtable.scratch import materialize_if_large
from tagtable.streaming.runner import (
    append_batch_idempotently,
    deduplicate_stream,
    read_appended_batches,
    start_foreach_batch,
)

LATE_RECORD_AGE = timedelta(hours=24)
BURST_GAP = timedelta(seconds=10)

_HOST_LOAD_SCHEMA = (
    "host string, window_start timestamp, "
    "latest struct<ts: timestamp, sample_id: bigint, connections: int, in_flight: int, max_load: bigint>"
)
_FEED_VOLUME_SCHEMA = "provider string, window_start timestamp, n_records bigint, n_late bigint, n_without_did bigint"
_LATENCY_TOTALS_SCHEMA = (
    "host string, window_start timestamp, "
    "n_requests bigint, n_failed bigint, n_timed bigint, total_ms double, max_ms bigint"
)
_FAILURE_WINDOWS_SCHEMA = "host string, session_id bigint, window_start timestamp, first_at timestamp, last_at timestamp, n_failed bigint"


def start_host_load(
    samples: DataFrame,
    output: str,
    checkpoint: str,
    width: timedelta = SAMPLE_PERIOD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Record each host's latest pool sample per window. Duplicates cannot change a maximum, so no state is needed."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_window(
            batch_df,
            ["host"],
            F.window("ts", interval_text(width)),
            latest_sample().alias("latest"),
        )

    return _start_aggregation_stream(
        samples, aggregate_batch, output, checkpoint, every
    )


def read_host_load(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest connection count, in-flight requests and capacity per host and window."""
    grouped = read_appended_batches(spark, output, _HOST_LOAD_SCHEMA).groupBy(
        "host", "window_start"
    )
    latest = grouped.agg(F.max("latest").alias("latest"))
    return latest.select(
        "host",
        "window_start",
        "latest.connections",
        "latest.in_flight",
        "latest.max_load",
    )


def start_feed_volume(
    feed: DataFrame,
    runs: DataFrame,
    output: str,
    checkpoint: str,
    max_lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count each provider's records per hour of ``seen_at``. Read the result with ``read_feed_volume``."""
    timestamped = feed.where(col("seen_at").isNotNull())
    records = timestamped.select(
        "seq", "run_id", "seen_at", is_valid_id("did").alias("has_did")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_window(
            join_run_metadata(batch_df, runs, "provider", "started_at"),
            ["provider"],
            F.window("seen_at", "1 hour"),
            count("*").alias("n_records"),
            count_if(~is_within("seen_at", "started_at", LATE_RECORD_AGE)).alias(
                "n_late"
            ),
            count_if(~col("has_did")).alias("n_without_did"),
        )

    return _start_aggregation_stream(
        deduplicate_stream(records, "seq", "seen_at", max_lateness),
        aggregate_batch,
        output,
        checkpoint,
        every,
    )


def read_feed_volume(spark: SparkSession, output: str) -> DataFrame:
    """Return hourly counts per provider of distinct records, late records and records without a valid ``did``."""
    grouped = read_appended_batches(spark, output, _FEED_VOLUME_SCHEMA).groupBy(
        "provider", "window_start"
    )
    return grouped.agg(*_sum_columns("n_records", "n_late", "n_without_did"))


def start_latency_totals(
    log: DataFrame,
    output: str,
    checkpoint: str,
    width: timedelta = timedelta(seconds=60),
    slide: timedelta = timedelta(seconds=20),
    max_lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate each host's requests over sliding windows. Read the result with ``read_latency_windows``."""
    requests = deduplicate_stream(
        request_outcomes(log, host_name(), "ts"), "request_id", "ts", max_lateness
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        sliding_window = F.window("ts", interval_text(width), interval_text(slide))
        return _aggregate_by_window(
            batch_df, ["host"], sliding_window, *latency_aggregates()
        )

    return _start_aggregation_stream(
        requests, aggregate_batch, output, checkpoint, every
    )


def read_latency_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the request count, failure count, and mean and maximum latency per host and window."""
    grouped = read_appended_batches(spark, output, _LATENCY_TOTALS_SCHEMA).groupBy(
        "host", "window_start"
    )
    mean_ms = try_divide(F.sum("total_ms"), F.sum("n_timed")).alias("mean_ms")
    return grouped.agg(
        *_sum_columns("n_requests", "n_failed"),
        mean_ms,
        F.max("max_ms").alias("max_ms")
    )


def start_failure_slots(
    log: DataFrame,
    output: str,
    checkpoint: str,
    max_lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count failed lookups in short tumbling windows. Read the result with ``read_failure_bursts``.

    A window is no longer than ``BURST_GAP``, so all its failures belong to the same burst regardless of later input.
    Spark's session windows would instead send all of a host's failures to one task and require a watermark.
    """
    failures = log.where(~col("ok")).select(
        "request_id", host_name(), "session_id", "ts"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_window(
            batch_df,
            ["host", "session_id"],
            F.window("ts", interval_text(BURST_GAP)),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            count("*").alias("n_failed"),
        )

    return _start_aggregation_stream(
        deduplicate_stream(failures, "request_id", "ts", max_lateness),
        aggregate_batch,
        output,
        checkpoint,
        every,
    )


def read_failure_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Merge failure windows into per-host bursts, in which consecutive failures are at most ``BURST_GAP`` apart."""
    grouped = read_appended_batches(spark, output, _FAILURE_WINDOWS_SCHEMA).groupBy(
        "host", "session_id", "window_start"
    )
    windows = grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *_sum_columns("n_failed")
    )
    endpoints = stack(
        lit(2), "first_at", "n_failed", "last_at", lit(0).cast("bigint")
    ).alias("ts", "n_failed")
    events = materialize_if_large(windows.select("host", "session_id", endpoints))
    bursts = OrderedGroups.of_any_size(
        events, ["host"], ["ts", "session_id", "n_failed"]
    ).streaks(
        "started_at",
        label=col("ts"),
        remember=["ts"],
        continues=lambda previous: is_within(previous["ts"], "ts", BURST_GAP),
    )
    return bursts.rows.groupBy("host", "started_at").agg(
        F.max("ts").alias("ended_at"),
        *_sum_columns("n_failed"),
        count_distinct("session_id").alias("n_sessions")
    )


def _aggregate_by_window(
    df: DataFrame, keys: list[str], window: Column, *aggregates: Column
) -> DataFrame:
    aggregated = df.groupBy(*keys, window).agg(*aggregates)
    return aggregated.withColumn("window_start", col("window.start")).drop("window")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _start_aggregation_stream(
    records: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    def append_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        append_batch_idempotently(aggregate_fn(batch_df), output, stream_id, batch_id)

    return start_foreach_batch(records, append_batch, checkpoint, every)
