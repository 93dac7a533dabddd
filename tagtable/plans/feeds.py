"""Queries that inspect feeds without loading them: individual loader steps and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tagtable.analytics import feed_quality
from tagtable.functions.ids import canonical_id, is_valid_id
from tagtable.functions.tags import split_tags, to_tag_set
from tagtable.functions.values import exceeds_int32, narrow_os
from tagtable.jobs.exports import quarantine_lines
from tagtable.operators.feeds import UPSERT, check_feed, normalize_feed
from tagtable.operators.lookup import parse_lookup_requests
from tagtable.operators.rows import get_latest_per_key
from tagtable.operators.tag_changes import union_tags_per_key
from tagtable.operators.validation import REJECT_REASON, filter_valid_rows
from tagtable.scratch import new_scratch_path
from tagtable.sources import archive
from tagtable.sources.dataset import Dataset
from tagtable.sources.feeds import JSON, read_feed


def scan_parquet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the loader reads from the Parquet feed."""
    return read_feed(spark, Dataset(spark, data_dir).path("tag_feed"))


def scan_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records that the loader reads from the JSON feed files."""
    feed_dir = new_scratch_path(spark, "json_feed")
    archive.write_lines(Dataset(spark, data_dir)["feed_lines"], feed_dir)
    return filter_valid_rows(read_feed(spark, feed_dir, JSON)).drop("line")


def normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's canonical key, tag list and raw OS code, with a reject reason if no load mode accepts it."""
    validated_df = check_feed(Dataset(spark, data_dir)["tag_feed"], UPSERT)
    records = normalize_feed(
        validated_df, col("os").alias("given_os"), "seq", REJECT_REASON
    )
    return records.withColumn("os", col("given_os")).drop("given_os")


def feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw ID in the feed to its canonical key."""
    raw_ids = (
        Dataset(spark, data_dir)["tag_feed"]
        .select(col("did").alias("raw_did"))
        .distinct()
    )
    return raw_ids.withColumn("did", canonical_id("raw_did"))


def feed_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's tag string into a list."""
    return Dataset(spark, data_dir)["tag_feed"].select(
        "seq", split_tags("tags").alias("tag")
    )


def feed_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's tags to the set that would be stored."""
    return Dataset(spark, data_dir)["tag_feed"].select(
        "seq", to_tag_set(split_tags("tags")).alias("tag")
    )


def feed_os_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OS code in the feed with its record count, its int32 value if in range, and an overflow flag."""
    feed = Dataset(spark, data_dir)["tag_feed"]
    os_counts = feed.groupBy(col("os").alias("raw_os")).agg(
        count("*").alias("n_records")
    )
    return os_counts.withColumns(
        {"os": narrow_os("raw_os"), "overflows": exceeds_int32("raw_os")}
    )


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each device, without merging values from earlier records."""
    feed = Dataset(spark, data_dir)["tag_feed"].where(is_valid_id("did"))
    return get_latest_per_key(
        feed.select(canonical_id("did").alias("did"), "seq", "tags", "os"),
        ["did"],
        "seq",
    )


def mentioned_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all tags in the feed for each device, regardless of operation."""
    feed = Dataset(spark, data_dir)["tag_feed"].where(is_valid_id("did"))
    return union_tags_per_key(normalize_feed(feed).drop("os"), ["did"])


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records to load and the listed IDs to look up, including duplicates."""
    dataset = Dataset(spark, data_dir)

    def count_records(source: str, df: DataFrame) -> DataFrame:
        return df.agg(lit(source).alias("source"), count("*").alias("n_records"))

    return count_records("tag_feed", dataset["tag_feed"]).union(
        count_records("id_lines", parse_lookup_requests(dataset["id_lines"]))
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report for each Parquet load."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.load_run_report(dataset["load_runs"], dataset["tag_feed"])


def json_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report for each JSON load."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.json_run_report(dataset["load_runs"], dataset["feed_lines"])


def quarantine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid JSON feed lines to a quarantine directory, each with its reject reason."""
    return quarantine_lines(
        Dataset(spark, data_dir)["feed_lines"], new_scratch_path(spark, "quarantine")
    )


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that have conflicting records within a load run."""
    return feed_quality.find_feed_key_conflicts(Dataset(spark, data_dir)["tag_feed"])


def provider_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each provider's incremental contribution relative to the table and to the other providers' feeds."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.provider_contribution(
        dataset.devices(), dataset["tag_feed"], dataset["load_runs"]
    )
