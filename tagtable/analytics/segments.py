"""Device segmentation using k-means clustering with one dimension per tag.

Centroids are stored as a table with one row per tag, so the vocabulary size is unbounded and only their norms are
collected to the driver. Tag sets are normalized to unit vectors so that large sets do not dominate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    count,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tagtable import sizing
from tagtable.functions.tags import explode_with_header
from tagtable.operators.cooccurrence import holdings
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize

# Weights are fixed-point integers with this scale, so their sums do not depend on row order.
_WEIGHT_SCALE = 2**16


def assign_device_segments(
    devices: DataFrame, n_segments: int = 16, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each tagged device a ``segment``. Initialization hashes the tag set, so identical sets share a segment."""
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    tagged = devices.where(col("tag").isNotNull()).select(
        "did", F.size("tag").alias("n_tags"), "tag"
    )
    tagged = (
        tagged.repartition(sizing.task_count(tagged), "did")
        .sortWithinPartitions("did")
        .persist()
    )
    try:
        assignments = tagged.withColumn(
            "segment", pmod(xxhash64(lit(seed), "tag"), lit(n_segments))
        )
        for _ in range(iterations):
            # Both sides are already partitioned by device, so this join needs no shuffle.
            assignments = tagged.join(
                _assign_nearest_segment(
                    tagged, _sum_segment_weights(assignments, n_segments), n_segments
                ).hint("merge"),
                "did",
            )
        return materialize(assignments.select("did", "n_tags", "segment"))
    finally:
        tagged.unpersist()


def _sum_segment_weights(assignments: DataFrame, n_segments: int) -> DataFrame:
    """Sum each tag's weight per segment. The row with a null tag holds the scaled segment sizes."""
    weight = when(col("tag").isNull(), _WEIGHT_SCALE).otherwise(
        ceil(_WEIGHT_SCALE / sqrt("n_tags"))
    )
    totals = (
        F.sum(when(col("segment") == segment, weight).otherwise(0))
        for segment in range(n_segments)
    )
    per_tag = assignments.withColumn("tag", explode_with_header("tag")).groupBy("tag")
    return materialize(per_tag.agg(array(*totals).alias("totals")))


def _assign_nearest_segment(
    tagged: DataFrame, totals: DataFrame, n_segments: int
) -> DataFrame:
    """Assign each device to the ``segment`` with the nearest centroid."""
    per_segment = totals.select(
        "tag", posexplode("totals").alias("segment", "total")
    ).groupBy("segment")
    is_size_row = col("tag").isNull()
    total = col("total").cast("double")
    centroid_stats = per_segment.agg(
        F.sum(when(is_size_row, total)), F.sum(when(~is_size_row, total * total))
    ).collect()
    # Squared Euclidean distance, omitting the device vector's squared norm, which is always 1.
    distances = [
        struct(
            sum_squares / size**2
            - 2 / size * F.sum(col("totals")[segment]) / sqrt(count("*")),
            lit(segment),
        )
        for segment, size, sum_squares in sorted(centroid_stats)
        if size
    ]
    nearest = array_min(array(*distances))["col2"] if distances else lit(0)
    weighted_tags = join_dimension(holdings(tagged), totals, ["tag"], identity=["did"])
    return weighted_tags.groupBy("did").agg(nearest.alias("segment"))
