"""Reader for a dataset directory, which holds stored tables alongside their archived inputs and logs.

Each table is stored at ``<folder>/<name>.parquet``. Schemas are explicit, so opening a table triggers no Spark job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtable.functions.tags import to_tag_set

_STUDENT_CELLS = "student_name string, student_city string, student_fees decimal(38,0), student_phone decimal(38,0)"

SCHEMAS = {
    "device_tags": "did string, tag array<string>, os int",
    "legacy_tags": "did string, tag string, os int",
    "students": f"student_id bigint, {_STUDENT_CELLS}",
    "load_runs": (
        "run_id bigint, started_at timestamp, provider string, feed_path string, is_json boolean, "
        "api_type string, operation string"
    ),
    "tag_feed": "seq bigint, run_id bigint, op string, did string, tags string, os bigint, seen_at timestamp",
    "feed_lines": "seq bigint, run_id bigint, line string",
    "id_lines": "list_name string, line string",
    "student_changes": (
        "stmt_id bigint, batch_id bigint, kind string, student_id bigint, cols array<string>, "
        f"{_STUDENT_CELLS}, student_email string"
    ),
    "song_inserts": (
        "seq bigint, id string, title string, album string, artist string, tags array<string>, blob_hex string"
    ),
    "playlist_writes": (
        "seq bigint, kind string, id string, title string, album string, artist string, song_id string"
    ),
    "lookup_log": (
        "request_id bigint, session_id bigint, ts timestamp, host string, did string, latency_ms bigint, ok boolean"
    ),
    "host_samples": (
        "sample_id bigint, session_id bigint, ts timestamp, host string, connections int, in_flight int, "
        "max_per_connection int"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a dataset directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def devices(self) -> DataFrame:
        """Return the stored devices with ``tag`` normalized to a tag set, regardless of how the file was written."""
        return self["device_tags"].withColumn("tag", to_tag_set("tag"))

    def id_list(self, list_name: str) -> DataFrame:
        """Return the lines of the given id list."""
        lines = self["id_lines"]
        return lines.where(lines["list_name"] == list_name)
