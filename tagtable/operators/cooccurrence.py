"""Exact device counts per tag and per co-occurring tag pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tagtable import sizing
from tagtable.functions.tags import explode_tags, tag_count
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize

TILE_SIDE = 256
MAX_MASKED_DEVICES = 62


def holdings(devices: DataFrame, *keep: str | Column) -> DataFrame:
    """Explode the tag sets into one row per ``did`` and ``tag``, retaining the ``keep`` columns."""
    return devices.select("did", *keep, explode_tags())


def count_devices_per_tag(devices: DataFrame) -> DataFrame:
    """Return each tag with ``n_devices``, the number of devices that have it."""
    return holdings(devices).groupBy("tag").agg(count("*").alias("n_devices"))


def count_tag_pairs(devices: DataFrame, min_devices: int) -> DataFrame:
    """Return pairs ``tag_a`` < ``tag_b`` co-occurring on at least ``min_devices``, with ``n_both``, ``n_a``, ``n_b``.

    This is the sparse product of the device-tag matrix with itself. Four exact optimisations limit skew from large or
    common tag sets. Infrequent tags are pruned first. The ``min_devices - 1`` largest sets are never expanded into
    pairs: every qualifying pair also occurs on another device, so their counts are added from a per-tag bitmask. The
    other sets are split into bounded tiles distributed across the cluster, and identical tiles are expanded only once.
    """
    device_tags = holdings(
        devices,
        _largest_devices_bitmask(
            devices, min(min_devices - 1, MAX_MASKED_DEVICES)
        ).alias("mask"),
    )
    frequent_tags = materialize(
        device_tags.groupBy("tag")
        .agg(count("*").alias("n"), bit_or("mask").alias("mask"))
        .where(col("n") >= min_devices)
        .withColumn("code", monotonically_increasing_id())
    )
    encoded = join_dimension(
        device_tags.where(col("mask") == 0),
        frequent_tags.select("tag", "code"),
        ["tag"],
        identity=["did"],
    )
    tag_sets = encoded.groupBy("did").agg(
        sort_array(collect_list("code")).alias("codes")
    )
    pairs = _count_pairs(tag_sets.where(size("codes") > 1))
    for side in "ab":
        tag_lookup = frequent_tags.toDF(
            *(f"{name}_{side}" for name in frequent_tags.columns)
        )
        pairs = join_dimension(
            pairs if sizing.is_small(frequent_tags) else materialize(pairs),
            tag_lookup,
            [f"code_{side}"],
        )

    left, right = (
        struct(col(f"tag_{side}").alias("tag"), col(f"n_{side}").alias("n"))
        for side in "ab"
    )
    min_tag = least(left, right)
    max_tag = greatest(left, right)
    n_both = col("n_unmasked") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    return pairs.where(n_both >= min_devices).select(
        min_tag["tag"].alias("tag_a"),
        max_tag["tag"].alias("tag_b"),
        n_both.alias("n_both"),
        min_tag["n"].alias("n_a"),
        max_tag["n"].alias("n_b"),
    )


def _largest_devices_bitmask(devices: DataFrame, n_devices: int) -> Column:
    """Assign a distinct bit to each of the ``n_devices`` devices with the most tags, and 0 to all others."""
    top_devices = (
        devices.orderBy(tag_count("tag").desc(), "did")
        .limit(max(n_devices, 0))
        .select("did")
        .collect()
    )
    bits = [
        when(col("did") == row.did, lit(1 << index))
        for index, row in enumerate(top_devices)
    ]
    return coalesce(*bits, lit(0)).cast("bigint")


def _count_pairs(tag_sets: DataFrame) -> DataFrame:
    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, size("codes"), lit(TILE_SIDE)))

    tiles = (
        tag_sets.withColumn("row_start", explode_tile_starts(lit(1)))
        .withColumn("column_start", explode_tile_starts(col("row_start")))
        .groupBy(
            F.slice("codes", "row_start", TILE_SIDE).alias("row_codes"),
            F.slice("codes", "column_start", TILE_SIDE).alias("column_codes"),
        )
        .agg(count("*").alias("weight"))
    )
    return (
        sizing.repartition_across_cores(tiles)
        .withColumn("code_a", explode("row_codes"))
        .withColumn("code_b", explode("column_codes"))
        .where(col("code_a") < col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("weight").alias("n_unmasked"))
    )
