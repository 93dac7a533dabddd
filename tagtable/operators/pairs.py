"""Tiled pair generation over group members, for results that must list every pair.

Each group is hashed into chunks of about ``CHUNK_SIZE`` members, and a tile is a pair of chunks. Tiles are distributed
across the cluster, so no single task holds a large group or generates all of its pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tagtable import sizing
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize, materialize_if_large

CHUNK_SIZE = 256

PairPredicate = Callable[[Column, Column], Column]


def chunk_members(members: DataFrame, min_members: int = 1) -> DataFrame:
    """Hash distinct (``group``, ``member``) rows into chunks: ``group``, ``chunk``, ``n_chunks`` and ``members``."""
    counts = members.groupBy("group").count().where(col("count") >= min_members)
    chunk_counts = materialize_if_large(
        counts.select("group", ceil(col("count") / CHUNK_SIZE).alias("n_chunks"))
    )
    chunk_id = pmod(xxhash64("member"), "n_chunks").alias("chunk")
    grouped = join_dimension(members, chunk_counts, ["group"]).groupBy(
        "group", chunk_id, "n_chunks"
    )
    return materialize(grouped.agg(collect_list("member").alias("members")))


def pairs_within(
    chunks: DataFrame, is_wanted: PairPredicate | None = None
) -> DataFrame:
    """Generate each group's unique pairs as ``first`` < ``second``, filtering with ``is_wanted`` before exploding."""

    def should_emit(left: Column, right: Column) -> Column:
        is_canonical = (col("own_chunk") != col("chunk")) | (left < right)
        return is_canonical & is_wanted(left, right) if is_wanted else is_canonical

    tiles = chunks.select(
        "group",
        col("chunk").alias("own_chunk"),
        col("members").alias("own_members"),
        explode(sequence("chunk", col("n_chunks") - 1)).alias("chunk"),
    )
    return _explode_tile_pairs(tiles, chunks, should_emit).select(
        *_ordered_pair_columns()
    )


def generate_cross_group_pairs(chunks: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Generate the Cartesian product of members for each pair of distinct groups (``first``, ``second``).
    Member pairs are returned as ``first`` < ``second``. Other ``group_pairs`` columns are passed through.
    """
    passthrough_columns = [
        name for name in group_pairs.columns if name not in ("first", "second")
    ]
    chunk_counts = chunks.select("group", "n_chunks").distinct()

    def explode_chunk_ids(df: DataFrame, group_column: str) -> DataFrame:
        joined = join_dimension(
            df.withColumnRenamed(group_column, "group"), chunk_counts, ["group"]
        )
        return joined.withColumn(
            "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
        ).drop("n_chunks")

    left = join_dimension(
        explode_chunk_ids(group_pairs, "first"),
        chunks.drop("n_chunks"),
        ["group", "chunk"],
    )
    left = left.withColumnsRenamed(
        {"group": "own_group", "chunk": "own_chunk", "members": "own_members"}
    )
    return _explode_tile_pairs(explode_chunk_ids(left, "second"), chunks).select(
        *_ordered_pair_columns(), *passthrough_columns
    )


def _explode_tile_pairs(
    tiles: DataFrame, chunks: DataFrame, predicate: PairPredicate | None = None
) -> DataFrame:
    tile_columns = [name for name in tiles.columns if name != "own_members"]
    joined = join_dimension(
        tiles, chunks.drop("n_chunks"), ["group", "chunk"], identity=tile_columns
    )
    repartitioned = sizing.repartition_across_cores(joined, *tile_columns)

    def build_member_pairs(left: Column) -> Column:
        right_members = (
            F.filter("members", lambda right: predicate(left, right))
            if predicate
            else col("members")
        )
        return struct(left.alias("own"), right_members.alias("partners"))

    per_member = repartitioned.select(
        *tile_columns, inline(transform("own_members", build_member_pairs))
    )
    return per_member.withColumn("other", explode("partners"))


def _ordered_pair_columns() -> list[Column]:
    return [
        least("own", "other").alias("first"),
        greatest("own", "other").alias("second"),
    ]
