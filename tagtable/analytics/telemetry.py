"""Reports on the lookup client's request log and connection pool samples."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
    window,
)

from tagtable.functions.tags import tag_count
from tagtable.functions.times import interval_text, is_within, micros_between, utc_day
from tagtable.operators.lookup import join_devices
from tagtable.operators.ordering import OrderedGroups, as_of_join
from tagtable.operators.validation import first_matching_label

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Tag set size buckets and their inclusive upper bounds.
SIZE_BUCKETS = {"0": 0, "1-9": 9, "10-99": 99, "100-999": 999, "1000+": 2**31 - 1}

SAMPLE_PERIOD = timedelta(seconds=5)
LOAD_BUCKETS = 10
UNKNOWN_LOAD = -1
NO_HOST = "none"


def request_outcomes(log: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``request_id``, ``failed``, ``latency_ms`` (null unless the request succeeded) and ``extra_cols``."""
    latency = when(col("ok"), col("latency_ms"))
    return log.select(
        "request_id",
        (~col("ok")).alias("failed"),
        latency.alias("latency_ms"),
        *extra_cols,
    )


def host_name() -> Column:
    """Return the request's host, or ``NO_HOST`` if it never reached one."""
    return coalesce("host", lit(NO_HOST)).alias("host")


def max_load() -> Column:
    """Return the sampled pool's capacity in concurrent requests."""
    return col("connections").cast("bigint") * col("max_per_connection")


def latency_summary(log: DataFrame) -> DataFrame:
    """Compute request and failure counts, duration, and latency mean, maximum and exact percentiles per session.

    Percentiles come from a histogram, so their cost scales with a session's distinct latencies, not its requests.
    """
    histogram = (
        request_outcomes(log, "session_id", "ts")
        .distinct()
        .groupBy("session_id", "latency_ms")
        .agg(
            count("*").alias("n"),
            count_if("failed").alias("n_failed"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
    n_timed = F.sum(when(col("latency_ms").isNotNull(), col("n")))
    percentiles = percentile("latency_ms", list(PERCENTILES.values()), col("n"))
    return histogram.groupBy("session_id").agg(
        F.sum("n").alias("n_requests"),
        F.sum("n_failed").alias("n_failed"),
        _integer_divide(
            micros_between(F.min("first_at"), F.max("last_at")), lit(10**6)
        ).alias("span_s"),
        (F.sum(col("latency_ms").cast("double") * col("n")) / n_timed).alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles of successful requests per host and UTC day, within ``1 / accuracy`` rank error."""
    successful = (
        request_outcomes(log, "host", utc_day("ts").alias("request_day"))
        .dropna()
        .distinct()
    )
    percentiles = percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy)
    return successful.groupBy("host", "request_day").agg(
        count("*").alias("n_requests"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def latency_by_set_size(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Summarize requests, failures and latency by fetched tag set size, pre-aggregating so each id is joined once."""
    per_id = (
        request_outcomes(log, "did")
        .distinct()
        .groupBy("did")
        .agg(*latency_aggregates())
    )
    joined = join_devices(
        devices.withColumn("n_tags", tag_count("tag")), per_id, "n_tags"
    )
    buckets = {
        name: col("n_tags") <= upper_bound for name, upper_bound in SIZE_BUCKETS.items()
    }
    return joined.groupBy(
        first_matching_label(missing=~col("found"), **buckets).alias("size_band")
    ).agg(
        F.sum("n_requests").alias("n_requests"),
        count("*").alias("n_ids"),
        F.sum("n_failed").alias("n_failed"),
        try_divide(F.sum("total_ms"), F.sum("n_timed")).alias("mean_ms"),
        F.max("max_ms").alias("max_ms"),
    )


def latency_aggregates() -> list[Column]:
    """Return partial aggregates of request outcomes that can be rolled up later."""
    return [
        count("*").alias("n_requests"),
        count_if("failed").alias("n_failed"),
        count("latency_ms").alias("n_timed"),
        F.sum(col("latency_ms").cast("double")).alias("total_ms"),
        F.max("latency_ms").alias("max_ms"),
    ]


def latency_under_load(
    log: DataFrame, samples: DataFrame, max_age: timedelta = 2 * SAMPLE_PERIOD
) -> DataFrame:
    """Summarize requests, failures and latency by host and last sampled pool utilization, in 10% buckets.

    ``load_band`` is -1 if the session had no sample of the host within ``max_age``, or the pool had no capacity.
    """
    pool_keys = ["session_id", "host"]
    raw_bucket = _integer_divide(
        col("in_flight").cast("bigint") * LOAD_BUCKETS, max_load()
    )
    bucket = when(
        max_load() > 0, least(greatest(raw_bucket, lit(0)), lit(LOAD_BUCKETS - 1))
    ).cast("int")
    loads = samples.groupBy(*pool_keys, "ts").agg(
        max_by(bucket, "sample_id").alias("band")
    )
    requests = request_outcomes(
        log.where(col("host").isNotNull()), *pool_keys, "ts"
    ).distinct()
    load = col("load")
    load_bucket = coalesce(
        when(is_within(load["ts"], "ts", max_age), load["band"]), lit(UNKNOWN_LOAD)
    )
    return (
        as_of_join(requests, loads, pool_keys, "ts", "request_id", "load")
        .groupBy("host", load_bucket.alias("load_band"))
        .agg(
            count("*").alias("n_requests"),
            count_if("failed").alias("n_failed"),
            avg("latency_ms").alias("mean_ms"),
        )
    )


def find_host_saturation_periods(
    samples: DataFrame,
    min_usage: Fraction = Fraction(4, 5),
    max_gap: timedelta = 2 * SAMPLE_PERIOD,
) -> DataFrame:
    """Find runs of consecutive samples, per session and host, with pool utilization of at least ``min_usage``."""
    scaled_in_flight = col("in_flight").cast("decimal(20,0)") * min_usage.denominator
    is_saturated = (max_load() > 0) & (
        scaled_in_flight >= max_load().cast("decimal(20,0)") * min_usage.numerator
    )
    flagged = samples.select(
        "session_id",
        "host",
        "ts",
        "sample_id",
        "in_flight",
        is_saturated.alias("saturated"),
    )
    streaks = OrderedGroups.of_any_size(
        flagged.distinct(), ["session_id", "host"], ["ts", "sample_id"]
    ).streaks(
        "first_sample_id",
        label=col("sample_id"),
        remember=["ts", "saturated"],
        continues=lambda prev: prev["saturated"] & is_within(prev["ts"], "ts", max_gap),
    )
    return (
        streaks.rows.where("saturated")
        .groupBy("first_sample_id", "session_id", "host")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_samples"),
            F.max("in_flight").alias("peak_in_flight"),
        )
    )


def latest_sample() -> Column:
    """Return an aggregate that selects a group's latest pool sample, breaking ties by highest ``sample_id``."""
    return F.max(
        struct(
            "ts", "sample_id", "connections", "in_flight", max_load().alias("max_load")
        )
    )


def host_load_windows(
    samples: DataFrame, window_size: timedelta = SAMPLE_PERIOD
) -> DataFrame:
    """Return each host's latest connections, in-flight requests and capacity per window, in batch or streaming."""
    windows = samples.groupBy("host", window("ts", interval_text(window_size))).agg(
        latest_sample().alias("latest")
    )
    return windows.select(
        "host",
        col("window.start").alias("window_start"),
        "latest.connections",
        "latest.in_flight",
        "latest.max_load",
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
