"""Queries that write, alter and read the generic keyed tables: students, songs and playlists."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from tagtable.analytics import playlists
from tagtable.jobs import writes
from tagtable.jobs.lookups import find_by_value
from tagtable.operators import lookup
from tagtable.operators.binding import validate_rows, conform_types
from tagtable.operators.lookup import Bound, KeyRange
from tagtable.operators.rows import diff_rows
from tagtable.operators.statements import DELETE_CELLS, DELETE_ROW, INSERT, UPDATE
from tagtable.plans.common import (
    create_empty_table,
    build_playlist_entries,
    get_playlist_inserts,
    create_table_from_dataset,
)
from tagtable.schema import LEGACY_TAGS, PLAYLISTS, SONGS, STUDENTS
from tagtable.sources.dataset import Dataset

EMAIL = "student_email"

PLAYLIST = "00000000-0000-4000-8000-000000000001"

RANGE_READS = {
    "titles": KeyRange(lower=Bound(["Fen"]), upper=Bound(["Interlude"])),
    "before": KeyRange(PLAYLIST, upper=Bound(["Interlude"], inclusive=False)),
    "albums": KeyRange(
        PLAYLIST, ["Interlude"], lower=Bound(["C"]), upper=Bound(["W"], inclusive=False)
    ),
    "after": KeyRange(PLAYLIST, lower=Bound(["Interlude", "M"], inclusive=False)),
}


def copy_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a bucketed table from its declared schema, write the students into it, and read it back."""
    table = create_empty_table(spark, "students", STUDENTS)
    writes.insert_rows(table, Dataset(spark, data_dir)["students"], strict=True)
    return table.read()


def copy_legacy_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the legacy table into a new table, matching columns by position. Rows without a key are rejected."""
    table = create_empty_table(spark, "legacy_tags", LEGACY_TAGS)
    writes.save_by_position(
        table, Dataset(spark, data_dir)["legacy_tags"], strict=False
    )
    return table.read()


def typed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each song insert's UUID, tag set and blob to the schema types, with a reject reason if invalid."""
    typed_df = conform_types(
        validate_rows(_get_song_inserts(Dataset(spark, data_dir)), SONGS), SONGS
    )
    return typed_df.select(
        "seq", "id", "tags", F.hex("data").alias("data_hex"), "reject_reason"
    )


def load_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw inserts into a new songs table and return its rows with each blob replaced by its byte length."""
    table = create_empty_table(spark, "songs", SONGS)
    writes.insert_rows(table, _get_song_inserts(Dataset(spark, data_dir)), "seq")
    return table.read().withColumn("blob_bytes", octet_length("data")).drop("data")


def load_playlists(
    spark: SparkSession, data_dir: str, order_by: str | None = "seq"
) -> DataFrame:
    """Create the playlist table and upsert its entries on their four-column key."""
    table = create_empty_table(spark, "playlists", PLAYLISTS)
    writes.insert_rows(table, get_playlist_inserts(Dataset(spark, data_dir)), order_by)
    return table.read()


def load_playlists_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all entries as simultaneous writes, resolving duplicate keys by the greatest song ID."""
    return load_playlists(spark, data_dir, order_by=None)


def delete_playlist_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay playlist inserts together with deletes of an entry, a key prefix or a whole playlist."""
    table = create_empty_table(spark, "playlists", PLAYLISTS)
    writes.replay_writes(table, Dataset(spark, data_dir)["playlist_writes"], "seq")
    return table.read()


def insert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert statements. Each writes only its listed columns; the row exists even if all cells are null."""
    return _apply_student_statements(Dataset(spark, data_dir), INSERT)


def update_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update statements as upserts. A row created by an update exists only while it has a non-null cell."""
    return _apply_student_statements(Dataset(spark, data_dir), UPDATE)


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cell-level delete statements, which set cells to null without removing the rows."""
    return _apply_student_statements(Dataset(spark, data_dir), DELETE_CELLS)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the row-level delete statements."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset, "students")
    writes.delete_by_key(table, _get_statements(dataset, DELETE_ROW))
    return table.read()


def replay_student_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all statements batch by batch, rejecting any batch that contains an invalid statement."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset, "students")
    writes.run_batches(table, dataset["student_changes"], "batch_id")
    return table.read()


def diff_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches, then diff the table versions to list inserted, deleted and updated rows and changed columns."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset, "students")
    before_df = table.read()
    writes.run_batches(table, dataset["student_changes"], "batch_id")
    return diff_rows(before_df, table.read(), STUDENTS.key)


def apply_as_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject invalid statements and apply the rest as one batch. On conflict, deletes win, then the greatest value."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset, "students")
    writes.run_batch(table, dataset["student_changes"], strict=False)
    return table.read()


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an email column to the students table without rewriting its data files."""
    table = create_table_from_dataset(Dataset(spark, data_dir), "students")
    table.add_column(EMAIL, "text")
    return table.read()


def add_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an email column, then backfill it from the updates that set only that column."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset, "students")
    table.add_column(EMAIL, "text")
    writes.run_statements(
        table,
        _get_statements(dataset, UPDATE).where(col("cols") == lit([EMAIL])),
        "stmt_id",
    )
    return table.read()


def drop_column(
    spark: SparkSession, data_dir: str, column: str = "student_phone"
) -> DataFrame:
    """Drop a column from the students table, then compact to remove its values from the data files."""
    table = create_table_from_dataset(Dataset(spark, data_dir), "students")
    table.drop_column(column)
    table.compact()
    return table.read()


def truncate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the students table and return its row counts before and after."""
    table = create_table_from_dataset(Dataset(spark, data_dir), "students")

    def count_rows(stage: str) -> DataFrame:
        return table.read().agg(lit(stage).alias("stage"), count("*").alias("n_rows"))

    before_df = count_rows("before")
    table.truncate()
    return before_df.union(count_rows("truncated"))


def filter_non_key(
    spark: SparkSession, data_dir: str, city: str = "Velmorra"
) -> DataFrame:
    """Filter students by city, with the predicate pushed down to the Parquet scan."""
    return lookup.filter_by_value(
        Dataset(spark, data_dir)["students"], STUDENTS, "student_city", city
    )


def build_city_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the students by city, and read the index back."""
    table = create_table_from_dataset(Dataset(spark, data_dir), "students")
    table.create_index("student_city")
    return table.read_index("student_city")


def lookup_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the students by name, and fetch those whose name occurs in any statement."""
    dataset = Dataset(spark, data_dir)
    return find_by_value(
        create_table_from_dataset(dataset, "students"),
        dataset["student_changes"].select("student_name"),
    )


def partition_slice(
    spark: SparkSession,
    data_dir: str,
    playlist_id: str = PLAYLIST,
    prefix: tuple[str, ...] = ("Interlude",),
) -> DataFrame:
    """Read one playlist partition both in full and filtered by a clustering key prefix (title, album, artist)."""
    key_ranges = {
        "partition": KeyRange(playlist_id),
        "prefix": KeyRange(playlist_id, prefix),
    }
    return clustering_range_read(spark, data_dir, key_ranges)


def clustering_range_read(
    spark: SparkSession, data_dir: str, key_ranges: Mapping[str, KeyRange] = RANGE_READS
) -> DataFrame:
    """Read playlist entries for several clustering key ranges (title, album, artist) in one filtered scan."""
    prefilter = reduce(
        operator.or_,
        (
            key_range.condition(PLAYLISTS, any_case=True)
            for key_range in key_ranges.values()
        ),
    )
    return lookup.read_ranges(
        build_playlist_entries(Dataset(spark, data_dir), prefilter),
        PLAYLISTS,
        key_ranges,
    )


def clustering_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each playlist's entries by title, album and artist."""
    ranked_df = lookup.rank_by_clustering_order(
        build_playlist_entries(Dataset(spark, data_dir)), PLAYLISTS
    )
    return ranked_df.withColumn("entry_no", col("entry_no").cast("int"))


def audit_playlist_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist entries whose song is missing or whose denormalized song fields are stale."""
    dataset = Dataset(spark, data_dir)
    return playlists.audit_playlist_entries(
        build_playlist_entries(dataset),
        playlists.get_latest_songs(dataset["song_inserts"]),
    )


def playlist_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist with the union of its songs' tags."""
    dataset = Dataset(spark, data_dir)
    return playlists.playlist_tag_sets(
        build_playlist_entries(dataset),
        playlists.get_latest_songs(dataset["song_inserts"]),
    )


def _get_song_inserts(dataset: Dataset) -> DataFrame:
    return dataset["song_inserts"].withColumnRenamed("blob_hex", "data")


def _get_statements(dataset: Dataset, kind: str) -> DataFrame:
    return dataset["student_changes"].where(col("kind") == kind)


def _apply_student_statements(dataset: Dataset, kind: str) -> DataFrame:
    table = create_table_from_dataset(dataset, "students")
    writes.run_statements(table, _get_statements(dataset, kind), "stmt_id")
    return table.read()
