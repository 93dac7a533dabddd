"""Approximate queries based on sketches and other compact summaries."""

from pyspark.sql import DataFrame, SparkSession

from tagtable.analytics import key_filter, sketches, telemetry
from tagtable.operators.lookup import parse_lookup_requests
from tagtable.scratch import new_scratch_path
from tagtable.sources.dataset import Dataset


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices that the feed assigns to each tag."""
    return sketches.approx_tag_reach(Dataset(spark, data_dir)["tag_feed"])


def approx_rolling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily device sketches, then use them to estimate daily and seven-day active devices."""
    sketch_dir = new_scratch_path(spark, "daily_sketches")
    sketches.write_daily_sketches(Dataset(spark, data_dir)["tag_feed"], sketch_dir)
    return sketches.rolling_devices(spark, sketch_dir)


def approx_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes for each pair of ID lists."""
    return sketches.approx_list_overlap(Dataset(spark, data_dir)["id_lines"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IDs, usually placeholders, account for at least 0.5% of the feed."""
    return sketches.approx_hot_keys(Dataset(spark, data_dir)["tag_feed"])


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lookup latency per host and day."""
    return telemetry.approx_latency_percentiles(Dataset(spark, data_dir)["lookup_log"])


def approx_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a membership filter for the table's keys, then probe it with all listed IDs."""
    dataset = Dataset(spark, data_dir)
    filter_dir = new_scratch_path(spark, "key_filter")
    key_filter.write_key_filter(dataset["device_tags"], filter_dir)
    return key_filter.probe_key_filter(
        parse_lookup_requests(dataset["id_lines"]), filter_dir
    )
