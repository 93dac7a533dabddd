"""Apply tag updates in a defined record order, tolerating late and duplicate records.

Each row stores the latest event for every tag, including removal tombstones, in hidden metadata columns. A record only
updates the parts of a row that no record at the same or a later position has set. A late append therefore cannot
restore a removed tag, and replaying a record is a no-op, even after other jobs have written to the row.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    sort_array,
    transform,
    when,
)

from tagtable.functions.columns import is_true
from tagtable.functions.tags import empty_if_null, tag_difference, tag_union
from tagtable.operators.feeds import build_mutation_log
from tagtable.operators.tag_changes import (
    get_latest_tag_events,
    extract_event_tags,
    filter_events_since_reset,
)
from tagtable.schema import DEVICE_TAGS, TableSpec


@dataclass(frozen=True)
class RecordOrder:
    """The names and types of the feed columns that define record order."""

    columns: Mapping[str, str]

    @property
    def bookkeeping(self) -> dict[str, str]:
        """The hidden metadata columns of a device table that uses this ordering."""
        position_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in self.columns.items())}>"
        events_type = f"array<struct<tag: string, at: {position_type}, held: boolean>>"
        return {
            "_mentions": events_type,
            "_reset_at": position_type,
            "_last_at": position_type,
        }

    def is_followed_by(self, spec: TableSpec) -> bool:
        return self.bookkeeping.items() <= spec.columns.items()


EVENT_TIME = RecordOrder({"seen_at": "timestamp", "seq": "bigint"})
RUN_ORDER = RecordOrder({"run_id": "bigint", "seq": "bigint"})

EVENT_TIME_TAGS = TableSpec(
    {**DEVICE_TAGS.columns, **EVENT_TIME.bookkeeping}, key=DEVICE_TAGS.key
)


def sighting_columns(spec: TableSpec) -> dict[str, str]:
    """Return the schema of the per-device updates that a table accepts."""
    return {
        "did": "string",
        **{name[1:]: spec.columns[name] for name in RUN_ORDER.bookkeeping},
        "os": "int",
    }


def sightings(feed: DataFrame, order: RecordOrder) -> DataFrame:
    """Reduce the valid records of a mixed feed to one update per device, using ``get_latest_tag_events``."""
    return get_latest_tag_events(
        build_mutation_log(feed, order_by=list(order.columns))
    ).drop("inserts")


def pool_sightings(deliveries: DataFrame) -> DataFrame:
    """Merge the updates from a bounded number of batches into one row per device."""
    return deliveries.groupBy("did").agg(
        flatten(collect_list("mentions")).alias("mentions"),
        F.max("reset_at").alias("reset_at"),
        F.max("last_at").alias("last_at"),
        max_by("os", "last_at").alias("os"),
    )


def apply_sightings(devices: DataFrame, arrived: DataFrame) -> DataFrame:
    """Upsert one update per device into the rows of a table with ordering metadata columns, and return the result."""

    def is_newer(name: str) -> Column:
        return col(name).isNotNull() & ~is_true(col(name) <= col(f"_{name}"))

    def flag_events(name: str, is_known: bool) -> Column:
        events = empty_if_null(name)
        known_flag = lit(is_known).alias("is_known")
        return transform(
            events,
            lambda event: F.struct(
                *_fields(event, "tag", "at"), known_flag, *_fields(event, "held")
            ),
        )

    def is_latest_for_tag(event: Column, index: Column) -> Column:
        return ~get("_sorted", index + 1)["tag"].eqNullSafe(event["tag"])

    # A stored event sorts after its incoming duplicate, so the duplicate is dropped.
    merged = (
        devices.join(arrived.withColumnRenamed("os", "new_os"), "did", "full")
        .withColumn(
            "_sorted",
            sort_array(
                concat(flag_events("_mentions", True), flag_events("mentions", False))
            ),
        )
        .withColumn(
            "_last",
            filter_events_since_reset(
                F.filter("_sorted", is_latest_for_tag),
                greatest("_reset_at", "reset_at"),
            ),
        )
        .withColumn(
            "_news",
            F.filter("_last", lambda event: is_newer("reset_at") | ~event["is_known"]),
        )
    )
    retained_tags = when(
        ~is_newer("reset_at"),
        tag_difference("tag", extract_event_tags("_news", held=False)),
    )
    updates = {
        "tag": tag_union(retained_tags, extract_event_tags("_news", held=True)),
        "os": when(is_newer("last_at"), col("new_os")).otherwise(col("os")),
        "_mentions": transform("_last", lambda event: event.dropFields("is_known")),
        "_reset_at": greatest("_reset_at", "reset_at"),
        "_last_at": greatest("_last_at", "last_at"),
    }
    return merged.withColumns(updates).select(devices.columns)


def _fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
