"""Size and overlap metrics for tag-based audiences."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from tagtable import sizing
from tagtable.operators.components import find_component_roots
from tagtable.operators.cooccurrence import holdings, count_tag_pairs
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize, materialize_if_large


def tag_reach_by_os(devices: DataFrame) -> DataFrame:
    """Count devices per tag and OS code, with the tag's total and its share of all devices with that OS code."""
    # Wrap the OS code in a struct to make the join key null-safe.
    keyed_devices = devices.withColumn("system", struct("os"))
    reach = (
        holdings(keyed_devices, "system")
        .groupBy("tag", "system")
        .agg(count("*").alias("n_devices"))
    )
    tag_totals = reach.groupBy("tag").agg(F.sum("n_devices").alias("tag_devices"))
    os_totals = materialize_if_large(
        keyed_devices.groupBy("system").agg(count("*").alias("system_devices"))
    )
    os_share = (col("n_devices") / col("system_devices")).alias("os_share")
    with_totals = join_dimension(
        reach.join(tag_totals, "tag"), os_totals, ["system"], identity=["tag"]
    )
    return with_totals.select("tag", "system.os", "n_devices", "tag_devices", os_share)


def tag_pair_overlap(devices: DataFrame, min_devices: int = 5) -> DataFrame:
    """Compute the Jaccard index and lift for each tag pair that co-occurs on at least ``min_devices`` devices."""
    n_tagged = devices.select(count("tag")).scalar()
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return count_tag_pairs(devices, min_devices).select(
        "*",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * n_tagged / (n_a * n_b)).alias("lift"),
    )


def cluster_tags_by_overlap(
    devices: DataFrame, min_devices: int = 5, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Label each tag with the smallest tag and size of its connected component in the thresholded overlap graph."""
    n_union = col("n_a") + col("n_b") - col("n_both")
    meets_threshold = (
        col("n_both") * min_jaccard.denominator >= n_union * min_jaccard.numerator
    )
    edges = (
        count_tag_pairs(devices, min_devices)
        .where(meets_threshold)
        .select("tag_a", "tag_b")
    )
    tag_roots = find_component_roots(edges).toDF("tag", "family_tag")
    sizes = tag_roots.groupBy("family_tag").agg((count("*") + 1).alias("family_size"))
    members = join_dimension(tag_roots, sizes, ["family_tag"]).unionByName(
        sizes.withColumn("tag", col("family_tag"))
    )
    tags = holdings(devices).select("tag").distinct()
    return tags.join(members, "tag", "left").select(
        "tag",
        coalesce("family_tag", "tag").alias("family_tag"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def frequent_tag_sets(
    devices: DataFrame, min_devices: int = 10, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Mine frequent itemsets: tag sets found on at least ``min_devices`` devices and ``min_share`` of tagged devices.

    Itemsets grow by one tag per pass. For each frequent prefix (``stem``) on a device, only the subsequent tags that
    are frequent with the prefix's parent are kept, so a candidate is counted only if both its parents are frequent.
    Support counting is a plain aggregation; unlike with an FP-tree, no task has to hold all devices with a common tag.
    """
    distinct_sets = (
        devices.where(col("tag").isNotNull())
        .groupBy("tag")
        .agg(count("*").alias("weight"))
    )
    prefixes = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    ).select(
        "set_id",
        "weight",
        array().cast("array<string>").alias("stem"),
        col("tag").alias("later"),
    )
    n_tagged = prefixes.agg(F.sum("weight")).collect()[0][0] or 0
    min_support_count = max(min_devices, math.ceil(n_tagged * min_share))

    levels = []
    while True:
        extensions = prefixes.select(
            "set_id", "weight", "stem", explode("later").alias("tag")
        )
        counts = extensions.groupBy("stem", "tag").agg(
            F.sum("weight").alias("n_devices")
        )
        frequent = materialize(counts.where(col("n_devices") >= min_support_count))
        levels.append(frequent)
        if frequent.groupBy("stem").count().where(col("count") > 1).isEmpty():
            break
        prefixes = _extend_frequent_prefixes(extensions, frequent)

    tags = array_append("stem", col("tag"))
    return reduce(DataFrame.union, levels).select(
        tags.alias("tags"), size(tags).alias("n_tags"), "n_devices"
    )


def _extend_frequent_prefixes(extensions: DataFrame, frequent: DataFrame) -> DataFrame:
    """Turn each frequent extension into a prefix, with its later frequent siblings in the tag set as the suffix."""
    frequent_extensions = join_dimension(
        extensions, frequent, ["stem", "tag"], "left_semi", identity=["set_id"]
    )
    siblings = frequent_extensions.groupBy("set_id", "weight", "stem").agg(
        sort_array(collect_list("tag")).alias("tags")
    )
    extendable = sizing.repartition_across_cores(
        materialize(siblings.where(size("tags") > 1)), "set_id", "stem"
    )
    return extendable.select("*", posexplode("tags").alias("place", "tag")).select(
        "set_id",
        "weight",
        array_append("stem", col("tag")).alias("stem"),
        F.slice("tags", col("place") + 2, size("tags")).alias("later"),
    )
