"""Shared helpers that set up the working tables for the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtable.operators.binding import validate_rows, conform_types
from tagtable.operators.rows import INSERT, get_latest_per_key
from tagtable.operators.validation import filter_valid_rows
from tagtable.schema import DEVICE_TAGS, LEGACY_TAGS, PLAYLISTS, STUDENTS, TableSpec
from tagtable.scratch import new_scratch_path
from tagtable.sources.dataset import Dataset
from tagtable.store import KeyedTable

STORED_TABLES = {
    "device_tags": DEVICE_TAGS,
    "legacy_tags": LEGACY_TAGS,
    "students": STUDENTS,
}

OPT_OUT_LIST = "optout"


def create_table_from_dataset(
    dataset: Dataset, name: str = "device_tags"
) -> KeyedTable:
    """Create a table whose first version references one of the dataset's stored tables, without copying data."""
    return KeyedTable.adopt(
        dataset.spark,
        new_scratch_path(dataset.spark, name),
        STORED_TABLES[name],
        dataset.path(name),
    )


def create_empty_table(spark: SparkSession, name: str, spec: TableSpec) -> KeyedTable:
    """Create an empty table at a new scratch path."""
    return KeyedTable.create(spark, new_scratch_path(spark, name), spec)


def get_playlist_inserts(dataset: Dataset) -> DataFrame:
    return dataset["playlist_writes"].where(col("kind") == INSERT)


def build_playlist_entries(
    dataset: Dataset, key_filter: Column | None = None
) -> DataFrame:
    """Build the playlist table from valid inserts without writing it. ``key_filter`` applies to the raw keys."""
    inserts = (
        get_playlist_inserts(dataset)
        if key_filter is None
        else get_playlist_inserts(dataset).where(key_filter)
    )
    valid_inserts = conform_types(
        filter_valid_rows(validate_rows(inserts, PLAYLISTS)), PLAYLISTS
    )
    return get_latest_per_key(
        valid_inserts.select(*PLAYLISTS.visible, "seq"), PLAYLISTS.key, "seq"
    ).drop("seq")
