"""Aggregate feeds into one net change per device, and apply those changes to device rows.

A net change has the ``CHANGE_COLUMNS`` schema. Applying it starts from an empty tag set if ``replaces`` is true and
from the stored set otherwise, removes ``remove_tags``, adds ``add_tags`` and sets ``os``. Net changes are independent
of table state, so they can be computed, stored and merged without reading a table.

Records for hot keys are partially aggregated before the shuffle, so each task's output for a device is bounded by
that device's distinct tags, regardless of its record count.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    isnull,
    lit,
    max_by,
    reduce,
    size,
    sort_array,
    struct,
    when,
)

from tagtable import sizing
from tagtable.functions.columns import ColumnOrName, as_column, is_true
from tagtable.functions.ids import canonical_id
from tagtable.functions.tags import (
    explode_with_header,
    empty_tag_set,
    null_if_empty,
    empty_if_null,
    split_tags,
    tag_union,
    to_tag_set,
)
from tagtable.functions.values import narrow_os
from tagtable.operators.feeds import OVERWRITE, POSITION, REMOVE, UPSERT, normalize_feed
from tagtable.operators.rows import get_latest_per_key
from tagtable.operators.skew import aggregate_by_key
from tagtable.schema import INSERT_MARKER

CHANGE_COLUMNS = {
    "did": "string",
    "replaces": "boolean",
    "add_tags": "array<string>",
    "remove_tags": "array<string>",
    "os": "int",
    "inserts": "boolean",
}

_CHANGE_FIELDS = [name for name in CHANGE_COLUMNS if name != "did"]


def with_position(feed: DataFrame) -> DataFrame:
    """Add a value-based position to an unordered feed, so that deduplication never depends on file order."""
    return (
        feed
        if POSITION in feed.columns
        else feed.withColumn(POSITION, struct("tags", "os"))
    )


def union_tags_per_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Union the ``tag`` arrays of each key into a tag set, and aggregate the other columns with ``agg_exprs``.

    Each record is exploded into one row per tag. Its other values appear only on the first row and are null on the
    rest, so aggregates that ignore nulls see each record once.
    """
    value_arrays = [
        array(name).alias(name) for name in df.columns if name not in (*keys, "tag")
    ]
    exploded = df.select(
        *keys,
        inline_outer(arrays_zip(empty_if_null("tag").alias("tag"), *value_arrays)),
    )
    aggregated = exploded.groupBy(*keys).agg(
        collect_set("tag").alias("tag"), *agg_exprs
    )
    return aggregated.withColumn("tag", when(size("tag") > 0, sort_array("tag")))


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each key, as ``did``, ``tags`` and ``os``.

    Tags are left as strings, so only the deduplicated records need to be split.
    """
    keyed = with_position(feed).select(
        canonical_id("did").alias("did"), POSITION, "tags", narrow_os("os").alias("os")
    )
    return get_latest_per_key(keyed, ["did"], POSITION).drop(POSITION)


def compute_feed_changes(feed: DataFrame, mode: str) -> DataFrame:
    """Compute the net changes for valid feed records that share one load mode."""
    replaces = mode in (UPSERT, OVERWRITE)
    if replaces:
        per_device = get_latest_records(feed).withColumn(
            "tag", to_tag_set(split_tags("tags"))
        )
    else:
        records = sizing.repartition_if_small(
            normalize_feed(with_position(feed), POSITION), "did"
        )
        per_device = union_tags_per_key(
            records, ["did"], F.max(struct(POSITION, "os"))["os"].alias("os")
        )
    return per_device.select(
        "did",
        lit(replaces).alias("replaces"),
        (empty_tag_set() if mode == REMOVE else col("tag")).alias("add_tags"),
        (col("tag") if mode == REMOVE else empty_tag_set()).alias("remove_tags"),
        "os",
        lit(mode == UPSERT).alias("inserts"),
    )


def get_latest_tag_events(log: DataFrame, keys: Sequence[str] = ("did",)) -> DataFrame:
    """Reduce a mutation log to the latest event per tag for each key.

    Appends and removals do not commute, but a tag's final state depends only on its latest event and the latest
    overwrite. The result has ``mentions`` (events with ``tag``, ``at`` and ``held``), ``reset_at`` (the latest
    overwrite), ``last_at`` and ``os`` (from the latest record), and ``inserts``.
    """
    return aggregate_by_key(log, keys, partial(_aggregate_tag_events, keys=keys))


def filter_events_since_reset(events: ColumnOrName, reset_at: Column) -> Column:
    """Return the tag events at or after the latest overwrite, or all events if there is no overwrite."""
    return F.filter(events, lambda event: reset_at.isNull() | (event["at"] >= reset_at))


def extract_event_tags(events: ColumnOrName, held: bool) -> Column:
    """Return the set of tags whose latest event added them (``held=True``) or removed them (``held=False``)."""
    return null_if_empty(
        sort_array(F.filter(events, lambda event: event["held"] == held)["tag"])
    )


def compute_net_changes(log: DataFrame, keys: Sequence[str] = ("did",)) -> DataFrame:
    """Compact an ordered log of mixed operations into one net change per key, with its ``last_at`` position."""
    reset_at = col("reset_at")
    return get_latest_tag_events(log, keys).select(
        *keys,
        reset_at.isNotNull().alias("replaces"),
        extract_event_tags(
            filter_events_since_reset("mentions", reset_at), held=True
        ).alias("add_tags"),
        when(reset_at.isNull(), extract_event_tags("mentions", held=False)).alias(
            "remove_tags"
        ),
        "os",
        "inserts",
        "last_at",
    )


def squash_changes(changes: DataFrame) -> DataFrame:
    """Combine a bounded number of successive net changes, ordered by ``position``, into one per device."""
    sorted_changes = sort_array(
        collect_list(struct(POSITION, struct(*_CHANGE_FIELDS).alias("change")))
    )["change"]
    steps = col("steps")
    squashed = reduce(F.slice(steps, 2, size(steps)), steps[0], _compose_changes)
    per_device = (
        changes.repartition("did").groupBy("did").agg(sorted_changes.alias("steps"))
    )
    return per_device.select("did", inline(array(squashed)))


def pack_changes(changes: DataFrame, struct_name: str) -> DataFrame:
    """Pack net changes into ``did`` and one struct, which is null for unmatched devices after an outer join."""
    return changes.select("did", struct(*_CHANGE_FIELDS).alias(struct_name))


def apply_change_to_tags(stored_tags: ColumnOrName, change: Column) -> Column:
    """Apply a packed change to a stored tag set. A null change keeps the stored tags."""
    added = change["add_tags"]
    removed = change["remove_tags"]
    remaining = when(removed.isNull(), as_column(stored_tags)).otherwise(
        array_except(stored_tags, removed)
    )
    return null_if_empty(
        when(change["replaces"] | isnull(stored_tags), added)
        .when(added.isNull(), remaining)
        .otherwise(sort_array(array_union(remaining, added)))
    )


def apply_tag_changes(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge net changes into device rows, inserting missing devices and preserving any extra columns."""
    change = col("_change")
    updates = {
        "tag": apply_change_to_tags("tag", change),
        "os": when(change.isNull(), col("os")).otherwise(change["os"]),
    }
    if INSERT_MARKER in devices.columns:
        updates[INSERT_MARKER] = is_true(INSERT_MARKER) | is_true(change["inserts"])
    return (
        devices.join(pack_changes(changes, "_change"), "did", "full")
        .withColumns(updates)
        .select(devices.columns)
    )


def _aggregate_tag_events(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    op, position = col("op"), col(POSITION)
    is_header = col("tag").isNull()
    records = log.select(
        *keys,
        POSITION,
        "os",
        "tag",
        (op != REMOVE).alias("gives"),
        op.isin(OVERWRITE, UPSERT).alias("resets"),
        (op == UPSERT).alias("inserts"),
    )
    per_tag = (
        records.withColumn("tag", explode_with_header("tag"))
        .groupBy(*keys, "tag")
        .agg(
            F.max(position).alias("at"),
            F.max(when(col("gives"), position)).alias("given_at"),
            F.max(when(is_header & col("resets"), position)).alias("reset_at"),
            max_by("os", when(is_header, position)).alias("os"),
            F.max("inserts").alias("inserts"),
        )
    )
    event = struct("tag", "at", col("at").eqNullSafe(col("given_at")).alias("held"))
    return per_tag.groupBy(*keys).agg(
        collect_list(when(~is_header, event)).alias("mentions"),
        F.max("reset_at").alias("reset_at"),
        F.max("at").alias("last_at"),
        F.max("os").alias("os"),
        F.max("inserts").alias("inserts"),
    )


def _compose_changes(earlier: Column, later: Column) -> Column:
    """Compose two successive packed changes into one equivalent change."""
    replaces = earlier["replaces"] | later["replaces"]
    still_removed = array_except(
        earlier["remove_tags"], empty_if_null(later["add_tags"])
    )
    return struct(
        replaces.alias("replaces"),
        apply_change_to_tags(earlier["add_tags"], later).alias("add_tags"),
        when(~replaces, tag_union(still_removed, later["remove_tags"])).alias(
            "remove_tags"
        ),
        later["os"].alias("os"),
        (earlier["inserts"] | later["inserts"]).alias("inserts"),
    )
