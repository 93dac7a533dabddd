"""Models trained on the stored tags. Holdout metrics are logged where available."""

from pyspark.sql import DataFrame, SparkSession

from tagtable.analytics import classifiers, segments, suggestions
from tagtable.sources.dataset import Dataset


def predict_missing_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely operating system for each tagged device."""
    return classifiers.predict_os(Dataset(spark, data_dir).devices()).rows


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tagged device by its similarity to high spenders."""
    return classifiers.lookalike_audience(Dataset(spark, data_dir).devices()).rows


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tagged devices into 16 segments."""
    return segments.assign_device_segments(Dataset(spark, data_dir).devices())


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five interest tags per device, excluding tags it already has."""
    return suggestions.suggest_tags(Dataset(spark, data_dir).devices()).rows
