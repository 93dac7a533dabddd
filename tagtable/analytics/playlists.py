"""Consistency checks and aggregations across a song table and a playlist table with denormalized song fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct

from tagtable.operators.rows import get_latest_per_key
from tagtable.operators.skew import join_dimension
from tagtable.operators.tag_changes import union_tags_per_key
from tagtable.operators.validation import first_matching_label
from tagtable.schema import PLAYLISTS

_DENORMALIZED_COLUMNS = PLAYLISTS.clustering


def get_latest_songs(inserts: DataFrame) -> DataFrame:
    """Return the latest insert for each song, whether or not that insert was valid."""
    songs = inserts.select(
        lower("id").alias("id"), "seq", *_DENORMALIZED_COLUMNS, "tags"
    )
    return get_latest_per_key(songs.where(col("id").isNotNull()), ["id"], "seq").drop(
        "seq"
    )


def audit_playlist_entries(entries: DataFrame, songs: DataFrame) -> DataFrame:
    """Return entries flagged as ``no_song_id``, ``unknown_song`` or ``stale``, with the song's current values."""
    current_songs = songs.select(
        col("id").alias("song_id"), struct(*_DENORMALIZED_COLUMNS).alias("song")
    )
    song = col("song")
    problem = first_matching_label(
        no_song_id=col("song_id").isNull(),
        unknown_song=song.isNull(),
        stale=song != struct(*_DENORMALIZED_COLUMNS),
    )
    joined = join_dimension(
        entries, current_songs, ["song_id"], "left", identity=PLAYLISTS.key
    )
    return joined.where(problem.isNotNull()).select(
        *PLAYLISTS.visible,
        problem.alias("problem"),
        *(song[name].alias(f"song_{name}") for name in _DENORMALIZED_COLUMNS),
    )


def playlist_tag_sets(entries: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each playlist's entry count, number of distinct known songs, and the union of their tags."""
    entry_counts = entries.groupBy("id", "song_id").agg(count("*").alias("n_entries"))
    song_tags = songs.select(
        col("id").alias("song_id"),
        col("tags").alias("tag"),
        lit(True).alias("is_known"),
    )
    totals = union_tags_per_key(
        join_dimension(
            entry_counts, song_tags, ["song_id"], "left", identity=["id"]
        ).drop("song_id"),
        ["id"],
        F.sum("n_entries").alias("n_entries"),
        count("is_known").alias("n_songs"),
    )
    return totals.select("id", "n_entries", "n_songs", col("tag").alias("tags"))
