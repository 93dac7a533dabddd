"""Tag membership history: when each device gained and lost each tag, derived from tag set changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    stack,
    when,
)

from tagtable import sizing
from tagtable.functions.tags import empty_tag_set, empty_if_null, tag_count, to_tag_set
from tagtable.operators.feeds import MIN_POSITION, OVERWRITE, POSITION, REMOVE
from tagtable.operators.ordering import OrderedGroups

Grouping = Callable[[DataFrame, Sequence[str], Sequence[str]], OrderedGroups]

# Ratios of in-memory to on-disk size when sorting a history with one row per step and one row per tag event.
STEP_EXPANSION_FACTOR = 8
TAG_EVENT_EXPANSION_FACTOR = 16


def compute_membership_intervals(mutation_log: DataFrame) -> DataFrame:
    """Return each continuous interval in which a ``did`` had a ``tag``, replaying the log on an empty table.

    ``gained_at`` and ``lost_at`` (null for open intervals) are integer log positions.
    """
    is_removal = col("op") == REMOVE
    step = col("step")
    steps = mutation_log.select(
        "did",
        col(POSITION).alias("step"),
        (col("op") == OVERWRITE).alias("replaces"),
        when(~is_removal, to_tag_set("tag")).alias("add_tags"),
        when(is_removal, to_tag_set("tag")).alias("remove_tags"),
    )
    tag_events = _mentions(steps.distinct(), OrderedGroups.of_any_size)
    # Gaps and islands: each streak contains one interval's add events, followed by its closing removal, if any.
    streaks = OrderedGroups.of_any_size(tag_events, ["did", "tag"], ["step"]).streaks(
        "gained_at",
        label=step,
        remember=["held", "next_reset"],
        continues=lambda prev: prev["held"]
        & (coalesce(prev["next_reset"], step) >= step),
    )
    interval_end = when(col("held"), col("next_reset")).otherwise(step)
    return (
        streaks.rows.where(col("held") | (step != col("gained_at")))
        .groupBy("did", "tag", "gained_at")
        .agg(max_by(interval_end, step).alias("lost_at"))
    )


def compute_membership_deltas(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``did``, ``tag``, ``step`` and ``change`` (+1 or -1) for net changes applied to stored devices.

    A step is a coarse-grained integer, such as a run's start time, with at most one net change per device. Stored
    tags are gained at ``MIN_POSITION``. Re-adding an existing tag emits both -1 and +1 in one step, so sum the deltas.
    """
    initial_state = devices.select(
        "did",
        lit(MIN_POSITION).alias("step"),
        lit(True).alias("replaces"),
        col("tag").alias("add_tags"),
        empty_tag_set().alias("remove_tags"),
    )
    steps = sizing.repartition_by_size(
        initial_state.unionByName(changes.select(initial_state.columns)),
        "did",
        growth=STEP_EXPANSION_FACTOR,
    )
    events_by_device = _mentions(steps, OrderedGroups.of_bounded_size)
    # Without this repartition, Spark keeps the device partitioning and sorts all of a hot device's events in one task.
    tag_events = sizing.repartition_by_size(
        events_by_device, "did", "tag", growth=TAG_EVENT_EXPANSION_FACTOR
    )
    next_event_step = lead("step").over(
        Window.partitionBy("did", "tag").orderBy("step")
    )
    intervals = tag_events.withColumn("until", least(next_event_step, "next_reset"))
    deltas = stack(lit(2), "step", lit(1), "until", lit(-1)).alias("step", "change")
    return (
        intervals.where("held")
        .select("did", "tag", deltas)
        .where(col("step").isNotNull())
    )


def _mentions(steps: DataFrame, group_fn: Grouping) -> DataFrame:
    """Explode each step into one event per tag added (``held`` is true) or removed.

    An overwrite also implicitly removes the tags it omits. To avoid joining every overwrite to every tag, each
    event includes ``next_reset``, the step of the device's next overwrite.
    """
    step = col("step")
    descending_steps = group_fn(
        steps.withColumn("_reversed", bitwise_not(step)), ["did"], ["_reversed"]
    )
    with_resets = descending_steps.latest(
        "next_reset", when(col("replaces"), step), inclusive=False
    ).rows
    return with_resets.select(
        "did",
        "step",
        "next_reset",
        tag_count("add_tags").alias("n_added"),
        posexplode(
            concat(empty_if_null("add_tags"), empty_if_null("remove_tags"))
        ).alias("place", "tag"),
    ).select(
        "did",
        "tag",
        "step",
        "next_reset",
        (col("place") < col("n_added")).alias("held"),
    )
