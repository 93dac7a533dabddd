"""Skew-aware cumulative window operations over ordered groups.

A window function sorts each group in a single task. To avoid this, hot groups are split into blocks of consecutive
rows. Each block is scanned independently, then combined with a carry-in value that aggregates the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tagtable.functions.columns import is_true, coalesce_zero
from tagtable.operators.skew import GROUP, LANDMARKS, HotGroups, find_hot_groups
from tagtable.scratch import materialize

_BLOCK = "_block"
_CARRY_IN = "_carried"
_PREVIOUS = "_previous"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    Create with ``of_any_size`` or ``of_bounded_size``, chain methods to add columns, and read the result from ``rows``.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of_bounded_size(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Skip skew detection for groups known to be small, such as those with one row per day."""
        return cls(df, keys, order, is_split=False)

    @classmethod
    def of_any_size(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect hot groups and split them into blocks. Detection requires an extra pass over large inputs."""
        sort_key = struct(*order)
        hot = find_hot_groups(df, keys, sort_key)
        if hot is None:
            return cls.of_bounded_size(df, keys, order)
        return cls(
            materialize(_assign_blocks(df, keys, sort_key, hot)),
            keys,
            order,
            is_split=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_BLOCK)

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value`` within each group. The value must be non-null."""
        return self._scan(
            name,
            value,
            F.sum,
            F.sum(value),
            col(name) + coalesce_zero(_CARRY_IN),
            inclusive=True,
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sum(name, lit(1))

    def latest(self, name: str, value: Column, inclusive: bool = True) -> OrderedGroups:
        """Forward-fill the last non-null ``value`` into a new column, including the current row if ``inclusive``."""
        block_agg = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._scan(
            name, value, _last_non_null, block_agg, coalesce(name, _CARRY_IN), inclusive
        )

    def streaks(
        self,
        name: str,
        label: Column,
        remember: Sequence[str],
        continues: Callable[[Column], Column],
    ) -> OrderedGroups:
        """Sessionize each group into streaks of consecutive rows, adding the ``label`` of each streak's first row.

        ``continues`` receives the previous row's ``remember`` columns as a struct and returns whether the current
        row belongs to the same streak.
        """
        with_previous = self.latest(_PREVIOUS, struct(*remember), inclusive=False)
        labelled = with_previous.latest(
            name, when(~is_true(continues(col(_PREVIOUS))), label)
        )
        return replace(labelled, frame=labelled.frame.drop(_PREVIOUS))

    def _scan(
        self,
        name: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        block_agg: Column,
        merged_value: Column,
        inclusive: bool,
    ) -> OrderedGroups:
        partition_by = [*self.keys, _BLOCK] if self.is_split else self.keys
        scanned = self.frame.withColumn(
            name,
            agg_fn(value).over(_cumulative_window(partition_by, self.order, inclusive)),
        )
        if not self.is_split:
            return replace(self, frame=scanned)
        group_key = struct(*self.keys)
        # Safe to broadcast: one row per block of a hot group, and the block count is close to the capped sample size.
        carry_in = (
            self.frame.where(col(_BLOCK).isNotNull())
            .groupBy(group_key.alias(GROUP), _BLOCK)
            .agg(block_agg.alias(_CARRY_IN))
            .withColumn(
                _CARRY_IN,
                agg_fn(col(_CARRY_IN)).over(
                    _cumulative_window([GROUP], [_BLOCK], inclusive=False)
                ),
            )
        )
        joined = scanned.withColumn(GROUP, group_key).join(
            broadcast(carry_in), [GROUP, _BLOCK], "left"
        )
        return replace(
            self, frame=joined.withColumn(name, merged_value).select(scanned.columns)
        )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    output_column: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, as a struct in ``output_column``.

    Both inputs must have ``keys`` and ``time_column``. States must be unique on these, and events on ``id_column``.
    """
    state = struct(*(column for column in states.columns if column not in keys))
    timeline = events.unionByName(
        states.select(*keys, time_column, state.alias("_state")),
        allowMissingColumns=True,
    )
    # States have a null event id and nulls sort first, so a state precedes events with the same timestamp.
    ordered = OrderedGroups.of_any_size(timeline, keys, [time_column, id_column])
    return (
        ordered.latest(output_column, col("_state"))
        .rows.where(col("_state").isNull())
        .drop("_state")
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], sort_key: Column, hot: HotGroups
) -> DataFrame:
    """Add a block id: the number of sampled boundaries at or before the row's sort key, or null outside hot groups."""
    with_blocks = df.withColumn(GROUP, struct(*keys)).join(
        broadcast(hot.table), GROUP, "left"
    )
    with_blocks = with_blocks.withColumn(_BLOCK, when(col(LANDMARKS).isNotNull(), 0))
    # Unroll the binary search so it stays in whole-stage codegen and never copies the boundary array.
    for bit in reversed(range(hot.most.bit_length())):
        candidate = col(_BLOCK) + 2**bit
        should_advance = get(LANDMARKS, candidate - 1) <= sort_key
        with_blocks = with_blocks.withColumn(
            _BLOCK, when(should_advance, candidate).otherwise(col(_BLOCK))
        )
    return with_blocks.select(*df.columns, _BLOCK)


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str], inclusive: bool
) -> WindowSpec:
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
