"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It needs about
log(n) iterations even for long chains, the number of edges never grows, and no component is collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize, materialize_if_large


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes are excluded from the result.
    """
    src, dst = map(col, input_edges.columns)
    edges = input_edges.where(src != dst).select(greatest(src, dst), least(src, dst))
    edges = materialize(edges.toDF("node", "lower").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges.withColumnRenamed("lower", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("lower").alias("least")
    )
    joined = join_dimension(
        edges.withColumnRenamed("lower", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("least", "via").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    src = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    joined = join_dimension(edges, min_neighbours, ["node"])
    return joined.select(src.alias("node"), col("least").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to its root."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "lower", lit(False)).alias("end", "leads_down")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("leads_down").alias("leads_down")
    )
    return degrees.where(col("leads_down") & (col("degree") > 1)).isEmpty()
