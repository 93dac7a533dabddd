"""Find devices with near-duplicate tag sets, which may indicate one device with two ids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtable import sizing
from tagtable.functions.tags import set_id, tag_count
from tagtable.operators.pairs import (
    chunk_members,
    generate_cross_group_pairs,
    pairs_within,
)
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize, materialize_if_large

MAX_TAGS_PER_SIGNATURE = 5


def find_similar_device_pairs(
    devices: DataFrame,
    min_jaccard: float = 0.8,
    min_tags: int = 10,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Find pairs ``did_a`` < ``did_b`` whose tag sets have an exact ``jaccard`` of at least ``min_jaccard``.

    Identical sets are deduplicated before comparison and never missed. Distinct sets are compared at most once, and
    only if they share a MinHash signature. ``miss_rate`` is the false negative rate at the threshold; it is lower for
    more similar pairs. Bucket sizes are not capped.
    """
    if not 0 < min_jaccard < 1 or min_tags < 1:
        raise ValueError(
            "min_jaccard must lie strictly between 0 and 1, and min_tags must be positive"
        )
    eligible = devices.where(tag_count("tag") >= min_tags).select(
        set_id("tag").alias("set_id"), "did", "tag"
    )
    eligible = materialize_if_large(eligible)
    tag_sets = materialize(
        eligible.groupBy("set_id", "tag").agg(F.count("*").alias("n_devices"))
    )
    bucketed = materialize(
        _compute_signatures(
            tag_sets, *choose_signature_params(min_jaccard, min_tags, miss_rate)
        )
    )
    candidates = materialize_if_large(
        _generate_candidate_pairs(tag_sets, bucketed, min_jaccard)
    )
    similar_pairs = materialize(
        _with_jaccard(candidates, tag_sets).where(col("jaccard") >= min_jaccard)
    )

    matched_ids = similar_pairs.select(
        explode(array("first", "second")).alias("set_id")
    )
    matched_ids = materialize_if_large(
        matched_ids.union(
            tag_sets.where(col("n_devices") > 1).select("set_id")
        ).distinct()
    )
    matched_devices = join_dimension(
        eligible.select("set_id", "did"), matched_ids, ["set_id"], "left_semi"
    )
    chunks = chunk_members(matched_devices.toDF("group", "member"))
    pairs = (
        pairs_within(chunks)
        .withColumn("jaccard", lit(1.0))
        .union(generate_cross_group_pairs(chunks, similar_pairs))
    )
    return pairs.toDF("did_a", "did_b", "jaccard")


def choose_signature_params(
    min_jaccard: float, min_tags: int, miss_rate: float
) -> tuple[int, int]:
    """Return the number of signatures per set and the number of tags per signature.

    A signature is a set's first k tags under a random permutation (bottom-k MinHash). Two sets collide if the first k
    tags of their union are in both, which is least likely for the smallest sets at the lowest similarity.
    """
    min_overlap = min_jaccard * min_tags
    length = max(1, min(MAX_TAGS_PER_SIGNATURE, math.floor(min_overlap) - 2))
    collision_prob = math.prod(
        (min_overlap - i) / (min_tags - i) for i in range(length)
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), length


def _generate_candidate_pairs(
    tag_sets: DataFrame, bucketed: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate set id pairs. Members track their earlier groups, so only a pair's first shared group emits it."""
    per_set = (
        _assign_comparison_groups(tag_sets, bucketed, min_jaccard)
        .groupBy("set_id")
        .agg(collect_set("group").alias("groups"))
    )
    exploded = per_set.withColumn("groups", sort_array("groups")).select(
        "*", posexplode("groups")
    )
    member = struct("set_id", F.slice("groups", 1, col("pos")).alias("earlier"))
    chunks = chunk_members(
        materialize(exploded.select("col", member).toDF("group", "member")),
        min_members=2,
    )
    pairs = pairs_within(
        chunks, lambda left, right: ~arrays_overlap(left["earlier"], right["earlier"])
    )
    return pairs.select("first.set_id", "second.set_id").toDF("first", "second")


def _assign_comparison_groups(
    tag_sets: DataFrame, bucketed: DataFrame, min_jaccard: float
) -> DataFrame:
    """Assign each ``set_id`` to its comparison groups.

    A group is either a whole bucket or the sets in a bucket that share a rare tag. Splitting loses no similar pairs
    and is applied only where it reduces the candidate count, which is in buckets inflated by common tags.
    """
    bucket_sizes = materialize_if_large(
        bucketed.groupBy("bucket").count().where(col("count") > 1)
    )
    collisions = join_dimension(
        bucketed, bucket_sizes.select("bucket"), ["bucket"], "left_semi"
    )
    buckets_per_set = collisions.groupBy("set_id").agg(
        collect_set("bucket").alias("buckets")
    )
    prefixes = materialize(
        _with_rarest_tags(
            tag_sets.join(buckets_per_set, "set_id"), tag_sets, min_jaccard
        )
    )
    members = prefixes.select("set_id", "rarest", explode("buckets").alias("bucket"))

    count = col("count").cast("double")
    sub_bucket_sizes = (
        members.select("bucket", explode("rarest").alias("tag"))
        .groupBy("bucket", "tag")
        .count()
    )
    split_costs = sub_bucket_sizes.groupBy("bucket").agg(
        F.sum(count * (count - 1)).alias("if_split")
    )
    buckets_to_split = bucket_sizes.join(split_costs, "bucket").where(
        col("if_split") < count * (count - 1)
    )
    flagged = join_dimension(
        members,
        materialize(buckets_to_split.select("bucket", "if_split")),
        ["bucket"],
        "left",
        ["set_id"],
    )
    sub_bucket_ids = transform("rarest", lambda tag: xxhash64("bucket", tag))
    groups = when(col("if_split").isNull(), array("bucket")).when(
        col("if_split") > 0, sub_bucket_ids
    )
    return flagged.select("set_id", explode(groups).alias("group"))


def _compute_signatures(
    tag_sets: DataFrame, n_signatures: int, length: int
) -> DataFrame:
    hashed = tag_sets.select(
        "set_id", transform("tag", lambda tag: xxhash64(tag)).alias("hashes")
    )
    seeded = sizing.repartition_across_cores(hashed, "set_id").withColumn(
        "seed", explode(sequence(lit(1), lit(n_signatures)))
    )
    permuted_hashes = sort_array(
        transform("hashes", lambda value: xxhash64("seed", value))
    )
    return seeded.select(
        "set_id", xxhash64(F.slice(permuted_hashes, 1, length)).alias("bucket")
    )


def _with_rarest_tags(
    candidate_sets: DataFrame, tag_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Replace ``tag`` with ``rarest``, a rarest-first prefix long enough that the prefixes of similar sets overlap.

    This is prefix filtering; see Chaudhuri et al., "A Primitive Operator for Similarity Joins" (ICDE 2006).
    """
    frequencies = (
        tag_sets.select(explode("tag").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("frequency"))
    )
    exploded = candidate_sets.select("set_id", "buckets", explode("tag").alias("tag"))
    ranked = (
        join_dimension(
            exploded, materialize_if_large(frequencies), ["tag"], identity=["set_id"]
        )
        .groupBy("set_id", "buckets")
        .agg(
            sort_array(collect_list(struct("frequency", "tag")))["tag"].alias(
                "by_rarity"
            )
        )
    )
    size = F.size("by_rarity")
    min_overlap = ceil(size * min_jaccard - 1e-9).cast("int")
    return ranked.select(
        "set_id",
        "buckets",
        F.slice("by_rarity", 1, size - min_overlap + 1).alias("rarest"),
    )


def _with_jaccard(candidates: DataFrame, tag_sets: DataFrame) -> DataFrame:
    for side in ("first", "second"):
        tags = tag_sets.select(
            col("set_id").alias(side), col("tag").alias(f"{side}_tags")
        )
        candidates = join_dimension(
            candidates, tags, [side], identity=["first", "second"]
        )
    n_both = F.size(array_intersect("first_tags", "second_tags"))
    jaccard = n_both / (F.size("first_tags") + F.size("second_tags") - n_both)
    return candidates.select("first", "second", jaccard.alias("jaccard"))
