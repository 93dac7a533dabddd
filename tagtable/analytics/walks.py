"""Similarity to a seed audience, using a random walk with restart on the bipartite device-tag graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, size

from tagtable import sizing
from tagtable.functions.columns import is_true
from tagtable.operators.cooccurrence import holdings
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize


def compute_random_walk_scores(
    devices: DataFrame, seeds: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score every tagged device by propagating weight from the seeds through shared tags (personalized PageRank).

    Devices whose ``did`` is in ``seeds`` start with equal scores that sum to 1. Each step splits a device's score
    evenly among its tags, then each tag's total among its devices; the restart probability is ``1 - damping``.
    Devices are partitioned once, and only one value per tag is materialized between steps.
    """
    if steps < 1:
        raise ValueError("a walk needs at least one step")
    seed_flags = seeds.select("did").distinct().withColumn("is_seed", lit(True))
    nodes = devices.where(col("tag").isNotNull()).join(seed_flags, "did", "left")
    nodes = nodes.select("did", "tag", is_true("is_seed").alias("is_seed"))
    nodes = (
        nodes.repartition(sizing.task_count(nodes), "did")
        .sortWithinPartitions("did")
        .persist()
    )
    try:
        initial_score = col("is_seed").cast("double") / max(
            nodes.where("is_seed").count(), 1
        )
        scored = nodes.withColumn("score", initial_score)
        for _ in range(steps):
            # Both sides are already partitioned by device, so this join needs no shuffle.
            propagated = nodes.join(
                _propagate_scores(nodes, scored).hint("merge"), "did"
            )
            scored = propagated.withColumn(
                "score", damping * col("received") + (1 - damping) * initial_score
            )
        return materialize(scored.select("did", "is_seed", "score"))
    finally:
        nodes.unpersist()


def _propagate_scores(nodes: DataFrame, scored: DataFrame) -> DataFrame:
    """Propagate ``score`` from devices to tags and back, and return the total received by each device."""
    contributions = holdings(
        scored.withColumn("part", col("score") / size("tag")), "part"
    )
    tag_shares = materialize(
        contributions.groupBy("tag").agg(avg("part").alias("share"))
    )
    incoming = join_dimension(holdings(nodes), tag_shares, ["tag"], identity=["did"])
    return incoming.groupBy("did").agg(F.sum("share").alias("received"))
