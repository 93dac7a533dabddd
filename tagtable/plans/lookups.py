"""Queries that read the device table: full scans and lookups by key, tag or ID list."""

from pyspark.sql import DataFrame, SparkSession

from tagtable.analytics import lists
from tagtable.functions.ids import is_id_line, lookup_key
from tagtable.functions.tags import tag_count
from tagtable.jobs.loader import load_feed
from tagtable.jobs.lookups import find_holders, get_device, look_up_lists
from tagtable.operators import lookup
from tagtable.operators.feeds import APPEND
from tagtable.plans.common import create_empty_table, create_table_from_dataset
from tagtable.schema import DEVICE_TAGS
from tagtable.scratch import new_scratch_path
from tagtable.sources import archive
from tagtable.sources.dataset import Dataset
from tagtable.sources.id_lists import read_id_lists


def device_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: append the feed to a new table, then look up every listed ID in it."""
    dataset = Dataset(spark, data_dir)
    table = create_empty_table(spark, "device_tags", DEVICE_TAGS)
    load_feed(table, dataset.path("tag_feed"), mode=APPEND, order_by="seq")
    return lookup.bulk_lookup(
        table.read(), lookup.parse_lookup_requests(dataset["id_lines"])
    )


def lookup_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup job on the ID list files and return the results it wrote."""
    dataset = Dataset(spark, data_dir)
    return look_up_lists(
        create_table_from_dataset(dataset),
        _write_id_list_files(dataset),
        new_scratch_path(spark, "lookup"),
    ).answers


def bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the archived ID list lines directly, without staging input files or writing output files."""
    dataset = Dataset(spark, data_dir)
    return lookup.bulk_lookup(
        dataset.devices(), lookup.parse_lookup_requests(dataset["id_lines"])
    )


def point_lookup(
    spark: SparkSession,
    data_dir: str,
    device_id: str = "00000000-0000-0000-0000-000000000000",
) -> DataFrame:
    """Return the full tag set for one device."""
    return get_device(create_table_from_dataset(Dataset(spark, data_dir)), device_id)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of the full device table."""
    return create_table_from_dataset(Dataset(spark, data_dir)).read()


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 devices in key order."""
    return lookup.preview(Dataset(spark, data_dir).devices(), DEVICE_TAGS.key)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags per device."""
    return (
        Dataset(spark, data_dir)
        .devices()
        .select("did", tag_count("tag").alias("n_tags"))
    )


def build_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index from tags to devices, and read it back."""
    table = create_table_from_dataset(Dataset(spark, data_dir))
    table.create_index("tag")
    return table.read_index("tag")


def lookup_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "spend:high"
) -> DataFrame:
    """Index the table by tag and find the devices with the given tag, scanning only the matching part of the index."""
    table = create_table_from_dataset(Dataset(spark, data_dir))
    table.create_index("tag")
    return find_holders(table, tag)


def scan_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that the lookup job reads from the ID list files."""
    return read_id_lists(spark, _write_id_list_files(Dataset(spark, data_dir)))


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list lines that meet the minimum ID length."""
    return Dataset(spark, data_dir)["id_lines"].where(is_id_line("line"))


def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ID line with its normalized lookup key."""
    return (
        counted_lines(spark, data_dir)
        .select("line")
        .distinct()
        .withColumn("did", lookup_key("line"))
    )


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs in each list that have no match in the device table."""
    dataset = Dataset(spark, data_dir)
    return lookup.find_unmatched_ids(
        dataset.devices(), lookup.parse_lookup_requests(dataset["id_lines"])
    )


def lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, hits and misses per list."""
    dataset = Dataset(spark, data_dir)
    return lists.lookup_summary(dataset.devices(), dataset["id_lines"])


def lookup_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched ID by the reason for the lookup miss."""
    dataset = Dataset(spark, data_dir)
    return lists.lookup_miss_reasons(
        dataset.devices(), dataset["id_lines"], dataset["tag_feed"]
    )


def list_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's ten most common tags with their lift relative to the full table."""
    dataset = Dataset(spark, data_dir)
    return lists.list_tag_profile(dataset.devices(), dataset["id_lines"])


def _write_id_list_files(dataset: Dataset) -> str:
    output_dir = new_scratch_path(dataset.spark, "id_lists")
    archive.write_id_lists(dataset["id_lines"], output_dir)
    return output_dir
