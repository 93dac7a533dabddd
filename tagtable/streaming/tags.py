"""Streaming jobs that update device tables as feed files arrive.

Each micro-batch is published as a patch, so its cost scales with the batch size rather than the table size. The table
tracks which record last updated each tag, so the stream needs no other state and no watermark.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagtable.jobs.intake import quarantine_rejects
from tagtable.jobs.loader import check_target
from tagtable.operators.event_time import EVENT_TIME, RUN_ORDER, sightings
from tagtable.operators.feeds import APPEND, validate_mutations
from tagtable.schema import SchemaError
from tagtable.store import Commit, KeyedTable
from tagtable.store.patches import SIGHTING_PATCH
from tagtable.streaming.runner import Progress, start_publishing


def start_tag_maintenance(
    feed: DataFrame, table: KeyedTable, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Apply a stream of mixed feed records to the table in (``run_id``, ``seq``) order, quarantining invalid records.

    Runs may be split across deliveries, arrive late or be redelivered; the result matches applying each record once,
    in order. The first micro-batch adds the hidden metadata columns this requires. The table still accepts other loads.
    """
    check_target(table.spec, APPEND)

    def publish_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not RUN_ORDER.is_followed_by(table.spec):
            table.add_columns(RUN_ORDER.bookkeeping)
        intake = quarantine_rejects(table, validate_mutations(batch_df))
        patch = table.stage_patch(sightings(batch_df, RUN_ORDER), SIGHTING_PATCH)
        table.publish_patch(patch, replace(intake.commit("replay"), progress=progress))

    return start_publishing(feed, table, publish_batch, checkpoint, every)


def start_event_time_tags(
    feed: DataFrame, table: KeyedTable, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Apply a stream of mixed feed records in (``seen_at``, ``seq``) order, tolerating late and duplicate records.

    Records without ``seen_at`` are skipped. The table must be created from ``operators.event_time.EVENT_TIME_TAGS``.
    """
    if not EVENT_TIME.is_followed_by(table.spec):
        raise SchemaError(
            "event-time maintenance needs a table that was created from EVENT_TIME_TAGS"
        )

    def publish_batch(batch_df: DataFrame, progress: Progress) -> None:
        patch = table.stage_patch(
            sightings(batch_df.where(col("seen_at").isNotNull()), EVENT_TIME),
            SIGHTING_PATCH,
        )
        table.publish_patch(patch, Commit("event_time_tags", progress=progress))

    return start_publishing(feed, table, publish_batch, checkpoint, every)
