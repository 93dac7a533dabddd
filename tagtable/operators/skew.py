"""Data skew handling: hot key detection, and aggregations and joins that spread hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tagtable import sizing
from tagtable.functions.columns import deterministic_uniform
from tagtable.scratch import materialize

GROUP = "_group"
LANDMARKS = "_landmarks"

MAX_LANDMARKS = 200_000
LANDMARKS_OF_A_HOT_GROUP = 4

# Ratio of in-memory to on-disk size. Aggregation keeps every exploded row, with its full key, in two hash tables.
FOLD_GROWTH = 64


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for a single task, each with a sorted sample of its sort keys.

    ``table`` has ``GROUP`` (the key struct) and ``LANDMARKS`` (the sample). It holds at most ``MAX_LANDMARKS`` sort
    keys in total regardless of input size, so it is safe to broadcast. ``most`` is the largest per-group sample size.
    """

    table: DataFrame
    most: int


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> HotGroups | None:
    """Sample about one row per block and return the groups that span several blocks, or None if there are none.

    ``sort_key`` distinguishes rows within a group. The sample only affects partitioning, never results. If it would
    exceed ``MAX_LANDMARKS``, it is downsampled, which produces larger blocks.
    """
    if sizing.is_small(rows):
        return None
    sample_score = deterministic_uniform(GROUP, "place")
    sample = (
        rows.select(struct(*keys).alias(GROUP), sort_key.alias("place"))
        .where(
            sample_score
            < 1 / sizing.get_setting(rows.sparkSession, sizing.ROWS_PER_BLOCK)
        )
        .orderBy(sample_score)
        .limit(MAX_LANDMARKS)
    )
    group_samples = sample.groupBy(GROUP).agg(
        sort_array(collect_list("place")).alias(LANDMARKS)
    )
    hot_samples = materialize(
        group_samples.where(size(LANDMARKS) >= LANDMARKS_OF_A_HOT_GROUP)
    )
    max_sample_size = hot_samples.agg(F.max(size(LANDMARKS))).first()[0]
    return HotGroups(hot_samples, max_sample_size) if max_sample_size else None


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, which explodes rows and then aggregates them in stages to one row per key.

    Non-skewed keys are shuffled once before exploding, with a size-based partition count, so ``agg_fn`` needs no
    further shuffle. Hot keys keep their input partitioning so they benefit from map-side partial aggregation.
    """
    if sizing.is_small(rows):
        return agg_fn(rows.repartition(sizing.task_count(rows), *keys))
    hot = find_hot_groups(rows, keys, monotonically_increasing_id())
    if hot is None:
        return agg_fn(sizing.repartition_by_size(rows, *keys, growth=FOLD_GROWTH))
    keyed_rows = rows.withColumn(GROUP, struct(*keys))
    hot_keys = broadcast(hot.table.select(GROUP))
    regular_rows, hot_rows = (
        keyed_rows.join(hot_keys, GROUP, how).drop(GROUP)
        for how in ("left_anti", "left_semi")
    )
    return agg_fn(
        sizing.repartition_by_size(regular_rows, *keys, growth=FOLD_GROWTH)
    ).union(agg_fn(hot_rows))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Join potentially skewed facts to a dimension with one row per key (inner, left, left_semi or left_anti).

    The dimension is broadcast if its source files are small, so it must not be larger than those files.
    Otherwise, falls back to ``join_salted``.
    """
    if sizing.is_small(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    return join_salted(facts, dimension, keys, how, identity)


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys, replicating their dimension rows for each salt value.

    The salt is a hash of the ``identity`` columns (all fact columns by default) and the input partition id. This also
    spreads out exact duplicates and stays deterministic across task retries.
    """
    keys = list(keys)
    hot = find_hot_groups(facts, keys, monotonically_increasing_id())
    if hot is None:
        return facts.join(dimension, keys, how)

    salt_counts = broadcast(
        hot.table.select(GROUP, size(LANDMARKS).cast("bigint").alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn(GROUP, struct(*keys)).join(
            salt_counts, GROUP, "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    left = add_salt(
        facts,
        pmod(xxhash64(spark_partition_id(), *(identity or facts.columns)), num_salts),
    )
    right = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
