"""Queries that load feeds into the device table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tagtable.analytics.feed_quality import rejects_by_provider
from tagtable.analytics.table_quality import table_totals
from tagtable.jobs.loader import load_feed, load_records, replay_mutations
from tagtable.jobs.runs import LOADED, summarize_run_changes, run_pending
from tagtable.operators.feeds import (
    APPEND,
    OVERWRITE,
    POSITION,
    REMOVE,
    UPSERT,
    check_feed,
    parse_operation_expr,
)
from tagtable.operators.tag_changes import apply_tag_changes, compute_feed_changes
from tagtable.operators.validation import filter_valid_rows
from tagtable.plans.common import create_table_from_dataset
from tagtable.scratch import new_scratch_path
from tagtable.sources import archive
from tagtable.sources.dataset import Dataset
from tagtable.sources.feeds import JSON
from tagtable.store import KeyedTable


def load_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed (the default mode): each device's latest record replaces its tags and OS code, even with nulls."""
    return _load_parquet(Dataset(spark, data_dir), UPSERT)


def load_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's tags to the stored tag sets."""
    return _load_parquet(Dataset(spark, data_dir), APPEND)


def load_feed_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the feed's tags from the stored tag sets."""
    return _load_parquet(Dataset(spark, data_dir), REMOVE)


def load_feed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tag sets of the devices in the feed. Unlike an upsert, this requires an OS code."""
    return _load_parquet(Dataset(spark, data_dir), OVERWRITE)


def upsert_text_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the legacy table, which stores each record's tags as a single string."""
    return _load_parquet(Dataset(spark, data_dir), UPSERT, target="legacy_tags")


def load_json_feed(spark: SparkSession, data_dir: str, mode: str = UPSERT) -> DataFrame:
    """Load all JSON feed files at once. They are unordered, so each device's highest-sorting record counts as latest."""
    dataset = Dataset(spark, data_dir)
    feed_dir = new_scratch_path(spark, "json_feed")
    archive.write_lines(dataset["feed_lines"], feed_dir)
    table = create_table_from_dataset(dataset)
    load_feed(table, feed_dir, JSON, mode)
    return table.read()


def append_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tags from all JSON feed files to the stored tag sets."""
    return load_json_feed(spark, data_dir, APPEND)


def load_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest Parquet run as a patch, so write volume scales with the run size rather than the table size."""
    dataset = Dataset(spark, data_dir)
    parquet_runs_df = dataset["load_runs"].where(~col("is_json"))
    latest_run_id = parquet_runs_df.agg(
        max_by("run_id", struct("started_at", "run_id"))
    ).collect()[0][0]
    feed_df = (
        dataset["tag_feed"]
        .where(col("run_id") == latest_run_id)
        .select("did", "tags", "os", col("seq").alias(POSITION))
    )
    table = create_table_from_dataset(dataset)
    load_records(table, feed_df, APPEND, as_patch=True)
    return table.read()


def run_loader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded loader run with its original files and flags. Failed runs leave the table unchanged."""
    table = _replay_recorded_runs(Dataset(spark, data_dir))
    table.compact()
    return table.read()


def audit_load_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded loader runs and count devices created, tags added and tags removed per run."""
    run_changes_df = summarize_run_changes(
        _replay_recorded_runs(Dataset(spark, data_dir))
    )
    is_loaded = (col("status") == LOADED).alias("loaded")
    return run_changes_df.select(
        "run_id", is_loaded, "n_records", "n_created", "n_gained", "n_lost"
    )


def replay_tag_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the operation specified by each record, in delivery order."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset)
    replay_mutations(table, dataset["tag_feed"])
    return table.read()


def rejected_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mixed-operation feed, then count rejected records by provider and reason."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset)
    replay_mutations(table, dataset["tag_feed"], as_patch=True)
    return rejects_by_provider(table.read_rejected(), dataset["load_runs"])


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the table totals before truncation, after truncation and after the reload."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset)
    stage_versions = {
        "before": table.compact().number,
        "truncated": table.truncate().number,
        "reloaded": load_feed(table, dataset.path("tag_feed"), order_by="seq").version,
    }
    return _compute_stage_totals(table, stage_versions)


def restore_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a load run in the wrong mode, append the feed instead, and return the table totals at each stage."""
    dataset = Dataset(spark, data_dir)
    table = create_table_from_dataset(dataset)
    feed_path = dataset.path("tag_feed")
    initial_version = table.version().number
    stage_versions = {
        "before": initial_version,
        "upserted": load_feed(table, feed_path, order_by="seq").version,
        "restored": table.restore(initial_version).number,
        "appended": load_feed(table, feed_path, mode=APPEND, order_by="seq").version,
    }
    return _compute_stage_totals(table, stage_versions)


def requested_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table after applying only the append records. Nothing is written."""
    return _preview_operation(Dataset(spark, data_dir), APPEND)


def requested_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table after applying only the remove records. Nothing is written."""
    return _preview_operation(Dataset(spark, data_dir), REMOVE)


def requested_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table after applying only the overwrite records. Nothing is written."""
    return _preview_operation(Dataset(spark, data_dir), OVERWRITE)


def _load_parquet(
    dataset: Dataset, mode: str, target: str = "device_tags"
) -> DataFrame:
    table = create_table_from_dataset(dataset, target)
    load_feed(table, dataset.path("tag_feed"), mode=mode, order_by="seq")
    return table.read()


def _replay_recorded_runs(dataset: Dataset) -> KeyedTable:
    table = create_table_from_dataset(dataset)
    feed_dir = new_scratch_path(dataset.spark, "feeds")
    runs = archive.restore_runs(
        dataset["load_runs"], dataset["tag_feed"], dataset["feed_lines"], feed_dir
    )
    run_pending(table, runs, parquet_order="seq")
    return table


def _preview_operation(dataset: Dataset, mode: str) -> DataFrame:
    feed_df = (
        dataset["tag_feed"]
        .where(parse_operation_expr("op") == mode)
        .withColumnRenamed("seq", POSITION)
    )
    return apply_tag_changes(
        dataset.devices(),
        compute_feed_changes(filter_valid_rows(check_feed(feed_df, mode)), mode),
    )


def _compute_stage_totals(
    table: KeyedTable, stage_versions: Mapping[str, int]
) -> DataFrame:
    def compute_totals(stage: str) -> DataFrame:
        return table_totals(table.read(stage_versions[stage])).select(
            lit(stage).alias("stage"), "*"
        )

    return reduce(DataFrame.union, map(compute_totals, stage_versions))
