"""Reports on the lookup client's logs."""

from pyspark.sql import DataFrame, SparkSession

from tagtable.analytics import telemetry
from tagtable.sources.dataset import Dataset


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, failures, duration and latency per lookup session."""
    return telemetry.latency_summary(Dataset(spark, data_dir)["lookup_log"])


def latency_by_set_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency and failures by the size of the fetched tag set."""
    dataset = Dataset(spark, data_dir)
    return telemetry.latency_by_set_size(dataset["lookup_log"], dataset.devices())


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency and failures by each host's last reported load."""
    dataset = Dataset(spark, data_dir)
    return telemetry.latency_under_load(dataset["lookup_log"], dataset["host_samples"])


def host_saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a connection pool was near capacity."""
    return telemetry.find_host_saturation_periods(
        Dataset(spark, data_dir)["host_samples"]
    )


def host_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's latest load per five-second window from the archived samples."""
    return telemetry.host_load_windows(Dataset(spark, data_dir)["host_samples"])
