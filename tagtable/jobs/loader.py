"""Read a feed, validate and normalise it, and load it into a device table."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from tagtable.jobs.intake import quarantine_rejects
from tagtable.operators.event_time import EVENT_TIME
from tagtable.operators.feeds import (
    APPEND,
    UPSERT,
    check_feed,
    validate_mutations,
    build_mutation_log,
    normalize_feed,
    parse_mode,
)
from tagtable.operators.rows import upsert_rows
from tagtable.operators.tag_changes import (
    compute_feed_changes,
    get_latest_records,
    compute_net_changes,
)
from tagtable.operators.validation import REJECT_REASON, filter_valid_rows
from tagtable.schema import TEXT_SET, SchemaError, TableSpec
from tagtable.scratch import materialize_if_large
from tagtable.sources.feeds import PARQUET, read_feed
from tagtable.store import Commit, KeyedTable
from tagtable.store.versions import Version

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

Publish = Callable[[Commit], Version]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``records`` includes duplicates and rejected records."""

    mode: str
    records: int
    rejected: int
    version: int
    seconds: float
    preview: Sequence[Row]


def load_feed(
    table: KeyedTable,
    path: str,
    feed_format: str = PARQUET,
    mode: str = UPSERT,
    *,
    order_by: str | None = None,
    strict: bool = False,
    as_patch: bool = False,
) -> LoadReport:
    """Load the feed at ``path`` into a device table.

    ``upsert`` and ``overwrite`` replace a device's tags, ``append`` (or ``add``) adds tags and ``remove`` removes
    them. Every mode sets ``os`` and creates missing devices. The mode and target table are validated before the
    feed is read. See ``read_feed`` for ``order_by`` and ``load_records`` for the other options.
    """
    start_time = time.monotonic()
    check_target(table.spec, parse_mode(mode))
    feed = read_feed(table.spark, path, feed_format, order_by)
    report = load_records(table, feed, mode, strict=strict, as_patch=as_patch)
    report = replace(report, seconds=time.monotonic() - start_time)
    log.info("loaded %s as version %d in %.1f s", path, report.version, report.seconds)
    return report


def load_records(
    table: KeyedTable,
    feed: DataFrame,
    mode: str = UPSERT,
    *,
    strict: bool = False,
    as_patch: bool = False,
) -> LoadReport:
    """Load feed records, ordered by the ``position`` column if present.

    Invalid records are quarantined with a reject reason; with ``strict`` they fail the whole load instead.
    ``as_patch`` writes only the net changes (merge-on-read), which suits loading a small feed into a large table.
    """
    start_time = time.monotonic()
    mode = parse_mode(mode)
    check_target(table.spec, mode)
    validated_df = validate_feed(feed, mode)
    intake = quarantine_rejects(table, validated_df, strict)
    preview = log_preview(validated_df, intake.records)
    publish = prepare_load(table, filter_valid_rows(validated_df), mode, as_patch)
    version = publish(intake.commit("load", mode=mode))
    return LoadReport(
        mode,
        intake.records,
        intake.rejected,
        version.number,
        time.monotonic() - start_time,
        preview,
    )


def replay_mutations(
    table: KeyedTable,
    feed: DataFrame,
    order_by: Sequence[str] = ("seq",),
    *,
    as_patch: bool = False,
) -> Version:
    """Apply each record's operation (the ``op`` column) in order and commit the result as a single version."""
    check_target(table.spec, APPEND)
    intake = quarantine_rejects(table, validate_mutations(feed))
    publish = _prepare_changes(
        table, compute_net_changes(build_mutation_log(feed, order_by)), as_patch
    )
    return publish(intake.commit("replay"))


def check_target(spec: TableSpec, mode: str) -> None:
    """Raise ``SchemaError`` if the table cannot be loaded in this mode. Only upsert supports a plain-text ``tag``."""
    if list(spec.key) != ["did"] or spec.columns.get("os") != "int":
        raise SchemaError(
            "a feed needs a table that is keyed by did and has an int column os"
        )
    if EVENT_TIME.is_followed_by(spec):
        raise SchemaError(
            "an event-time table takes feeds only through start_event_time_tags"
        )
    allowed_types = (TEXT_SET, "text") if mode == UPSERT else (TEXT_SET,)
    if spec.columns.get("tag") not in allowed_types:
        raise SchemaError(
            f"mode {mode} needs a tag column of type {TEXT_SET}, not {spec.columns.get('tag')}"
        )


def validate_feed(feed: DataFrame, mode: str) -> DataFrame:
    """Flag invalid records with a reject reason. The result is read twice: for rejects, then for changes.

    Parsing dominates a JSON load, so large JSON feeds are materialised, keeping the raw line only for rejects.
    """
    validated_df = check_feed(feed, mode)
    if "line" not in validated_df.columns:
        return validated_df
    return materialize_if_large(
        validated_df.withColumn(
            "line", when(col(REJECT_REASON).isNotNull(), col("line"))
        )
    )


def log_preview(validated_df: DataFrame, n_records: int) -> list[Row]:
    """Log the record count and a normalised preview of the first valid records, and return the preview."""
    preview = normalize_feed(filter_valid_rows(validated_df)).take(PREVIEW_ROWS)
    log.info(
        "the feed has %d records, among them:\n%s",
        n_records,
        "\n".join(map(str, preview)),
    )
    return preview


def prepare_load(
    table: KeyedTable, records_df: DataFrame, mode: str, as_patch: bool
) -> Publish:
    """Run the load steps that do not depend on existing rows, and return a callback that publishes the result."""
    if table.spec.columns["tag"] == TEXT_SET:
        return _prepare_changes(table, compute_feed_changes(records_df, mode), as_patch)
    latest_df = get_latest_records(records_df).withColumnRenamed("tags", "tag")
    return partial(table.merge, latest_df, partial(upsert_rows, key=["did"]))


def _prepare_changes(
    table: KeyedTable, changes_df: DataFrame, as_patch: bool
) -> Publish:
    if as_patch:
        return partial(table.publish_patch, table.stage_patch(changes_df))
    return partial(table.merge_tag_changes, changes_df)
