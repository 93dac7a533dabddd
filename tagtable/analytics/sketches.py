"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle every id.

Distinct counts use theta sketches. A theta sketch retains only the smallest hashes, so it has bounded size, is exact
for small sets, and is unaffected by duplicates or row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from tagtable.functions.ids import canonical_id, is_valid_id
from tagtable.functions.times import utc_day
from tagtable.operators.cooccurrence import holdings
from tagtable.operators.feeds import get_tag_assignments
from tagtable.operators.lookup import parse_lookup_requests
from tagtable.operators.pairs import chunk_members, pairs_within
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize

# Log2 of the sketch sizes. The relative error is about 1 / sqrt(size): 1.6% and 0.8%.
TAG_SKETCH_BITS = 12
FINE_SKETCH_BITS = 14

TRACKED_KEYS = 10_000
MERGE_GROUPS = 256

_DAILY_SCHEMA = "seen_day date, sketch binary"


def approx_tag_reach(feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct devices that the feed assigns to each tag."""
    reach = theta_sketch_estimate(theta_sketch_agg("did", TAG_SKETCH_BITS))
    hashed = get_tag_assignments(feed).withColumn("did", xxhash64("did"))
    return holdings(hashed).groupBy("tag").agg(reach.alias("approx_devices"))


def write_daily_sketches(feed: DataFrame, path: str) -> None:
    """Append one sketch of device ids per UTC day to ``path``. Overlapping feeds are not double-counted."""
    valid = feed.where(is_valid_id("did") & col("seen_at").isNotNull())
    sketch = theta_sketch_agg(canonical_id("did"), FINE_SKETCH_BITS)
    valid.groupBy(utc_day("seen_at").alias("seen_day")).agg(
        sketch.alias("sketch")
    ).write.parquet(path, mode="append")


def rolling_devices(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Estimate distinct devices for each active day and its trailing ``days``-day window, from stored sketches only."""
    daily = spark.read.schema(_DAILY_SCHEMA).parquet(path)
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    same_day_sketch = when(col("age") == 0, col("sketch"))
    windows = exploded.groupBy(date_add("seen_day", "age").alias("seen_day")).agg(
        theta_sketch_estimate(theta_union_agg(same_day_sketch, FINE_SKETCH_BITS)).alias(
            "approx_day"
        ),
        theta_sketch_estimate(theta_union_agg("sketch", FINE_SKETCH_BITS)).alias(
            "approx_week"
        ),
    )
    return windows.where(col("approx_day") > 0)


def approx_list_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of every pair of id lists, joining sketches instead of ids."""
    sketches = materialize(
        parse_lookup_requests(lines)
        .groupBy("list_name")
        .agg(theta_sketch_agg("did", FINE_SKETCH_BITS).alias("sketch"))
    )
    list_names = sketches.select(
        lit(0).alias("group"), col("list_name").alias("member")
    )
    pairs = pairs_within(chunk_members(list_names)).toDF("list_a", "list_b")
    for side in "ab":
        side_sketches = sketches.toDF(f"list_{side}", side)
        pairs = join_dimension(
            pairs, side_sketches, [f"list_{side}"], identity=["list_a", "list_b"]
        )
    return pairs.select(
        "list_a",
        "list_b",
        theta_sketch_estimate(theta_union("a", "b", FINE_SKETCH_BITS)).alias(
            "approx_union"
        ),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("approx_shared"),
    )


def approx_hot_keys(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the keys with at least ``min_share`` of a feed's records. Keys just below it may also be returned.

    Uses a single-pass frequent-items sketch; only sketches are shuffled, and they are merged in two stages.
    The count error is below ``4 / TRACKED_KEYS`` of all records, so ``min_share`` must be well above that.
    """
    threshold = min_share - 4 / TRACKED_KEYS
    if threshold < min_share / 2:
        raise ValueError(f"min_share must be at least {8 / TRACKED_KEYS}")
    keys = feed.where(is_valid_id("did")).select(
        canonical_id("did").alias("did"),
        pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"),
    )
    partial = keys.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(did, {TRACKED_KEYS})").alias("sketch"),
        count("*").alias("n"),
    )
    merged = partial.groupBy(lit(0).alias("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
        F.sum("n").alias("n"),
    )
    top_keys = merged.select(
        "n", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})"))
    )
    return top_keys.where(col("count") >= col("n") * threshold).select(
        col("item").alias("did"), col("count").alias("approx_records")
    )
