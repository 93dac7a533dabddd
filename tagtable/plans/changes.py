"""Queries over the mixed-operation feed: compaction, change data capture, rollback and history."""

from pyspark.sql import DataFrame, SparkSession

from tagtable.analytics import changes
from tagtable.jobs.exports import compact_feed
from tagtable.jobs.loader import replay_mutations
from tagtable.plans.common import create_table_from_dataset
from tagtable.scratch import new_scratch_path
from tagtable.sources.dataset import Dataset


def compact_mutation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as one net change per device."""
    return compact_feed(
        Dataset(spark, data_dir)["tag_feed"], new_scratch_path(spark, "compacted_feed")
    ).drop("inserts")


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that the feed inserts or updates, excluding no-ops, for downstream consumers."""
    dataset = Dataset(spark, data_dir)
    return changes.table_change_feed(dataset.devices(), dataset["tag_feed"])


def roll_back_provider(
    spark: SparkSession, data_dir: str, provider: str = "provider_c"
) -> DataFrame:
    """Return the corrections that roll back one provider's records while preserving those of other providers."""
    dataset = Dataset(spark, data_dir)
    return changes.roll_back_provider(
        dataset.devices(), dataset["tag_feed"], dataset["load_runs"], provider
    )


def tag_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each device had each tag."""
    return changes.tag_membership_history(Dataset(spark, data_dir)["tag_feed"])


def daily_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and total devices per tag and load day."""
    dataset = Dataset(spark, data_dir)
    return changes.daily_audience_size(
        dataset.devices(), dataset["tag_feed"], dataset["load_runs"]
    )


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected result of each logged lookup as of its request time."""
    dataset = Dataset(spark, data_dir)
    return changes.lookup_as_of_request(
        dataset.devices(),
        dataset["tag_feed"],
        dataset["load_runs"],
        dataset["lookup_log"],
    )


def maintain_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to an indexed table as a patch, and return the updated index with new entries flagged."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset)
    indexed_version = table.create_index("tag")
    replay_mutations(table, dataset["tag_feed"], as_patch=True)
    return table.read_index("tag", new_since=indexed_version.number)
