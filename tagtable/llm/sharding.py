"""Shard a corpus using best-fit-decreasing bin packing, without splitting any group of documents.

Spark sums the bytes per group and builds a histogram of group sizes. The packing is planned from that histogram
(``shard_plan.py``), and Spark then numbers the groups of each size and joins them to the plan to get their shards.

Every input row needs a ``group`` and a ``size``; ``measure_documents`` derives both from the text. Rows with a null
group form one group, and a null size counts as 0. Every row is assigned a shard, including duplicates and rows without
an id. Groups of equal size are ordered by hash. An empty corpus produces no shards.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tagtable import sizing
from tagtable.llm import shard_plan
from tagtable.llm.runtime import write_checkpoint
from tagtable.llm.shard_plan import Plan
from tagtable.operators.skew import join_salted

ROW_OVERHEAD = 8

# Sizes are rounded up to this many significant bits (under 0.02% error), capping the histogram at 2**19 entries.
SIZE_BITS = 14

MAX_SHARDS = 2**18

_MIN_SALTS = 64


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``ROW_OVERHEAD``) and ``group`` (the text's hash). Null text counts as empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    size = octet_length(text).cast("bigint") + ROW_OVERHEAD
    return docs.withColumns({"size": size, "group": unhex(sha2(text, 256))})


def shard_by_capacity(df: DataFrame, capacity: int) -> DataFrame:
    """Add ``shard`` and a contiguous ``slot``, packing shards to ``capacity``. Oversized groups get their own shard."""
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def make_plan(histogram: Mapping[int, int]) -> Plan:
        if (
            sum(min(size, capacity) * count for size, count in histogram.items())
            > capacity * MAX_SHARDS
        ):
            raise ValueError(
                f"a capacity of {capacity} makes more than {MAX_SHARDS} shards"
            )
        return shard_plan.best_fit_decreasing(histogram, capacity)

    return _assign_shards(df, make_plan)


def shard_evenly(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and a contiguous ``slot``, using the smallest capacity that needs at most ``n_shards``.

    No shard exceeds the least loaded one by more than the size of its own smallest group.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards")
    return _assign_shards(df, partial(shard_plan.even_shards, n_shards=n_shards))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    sorted_df = (
        sharded_df.drop("group")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_shards(
    df: DataFrame, make_plan: Callable[[Mapping[int, int]], Plan]
) -> DataFrame:
    key = struct("group").alias("key")
    size = col("size").cast("bigint").alias("size")
    row_id = monotonically_increasing_id().alias("place")
    keyed_df = write_checkpoint(
        df.drop("shard", "slot").select(key, size, row_id, struct("*").alias("row"))
    )
    groups_df = write_checkpoint(
        keyed_df.groupBy("key").agg(
            _round_up_size(greatest(F.sum("size"), lit(1))).alias("size")
        )
    )
    plan = make_plan(dict(groups_df.groupBy("size").count().collect()))

    n_salts = max(
        _MIN_SALTS,
        math.ceil(
            keyed_df.count()
            / sizing.get_setting(df.sparkSession, sizing.ROWS_PER_BLOCK)
        ),
    )
    numbered_df = _with_salted_row_number(
        groups_df, "size", col("key"), n_salts, "number"
    )
    ranges_df = df.sparkSession.createDataFrame(_plan_to_ranges(plan))
    assigned_df = numbered_df.join(broadcast(ranges_df), "size").where(
        col("number").between(col("first"), col("last"))
    )
    sharded_df = join_salted(
        keyed_df,
        write_checkpoint(assigned_df.select("key", "shard")),
        ["key"],
        identity=["place"],
    )
    return _with_salted_row_number(
        sharded_df, "shard", col("place"), n_salts, "slot"
    ).select("row.*", "shard", "slot")


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("bigint")
    return size + pmod(-size, unit)


def _plan_to_ranges(plan: Plan) -> pa.Table:
    """Build a lookup table that maps each size and inclusive range of group numbers to a shard."""
    ranges, offsets = [], Counter()
    for shard, counts in enumerate(plan):
        for size, count in counts.items():
            ranges.append(
                {
                    "size": size,
                    "first": offsets[size],
                    "last": offsets[size] + count - 1,
                    "shard": shard,
                }
            )
            offsets[size] += count
    schema = pa.schema(
        {
            "size": pa.int64(),
            "first": pa.int64(),
            "last": pa.int64(),
            "shard": pa.int32(),
        }
    )
    return pa.Table.from_pylist(ranges, schema)


def _with_salted_row_number(
    df: DataFrame, partition_col: str, row_id: Column, n_salts: int, output_col: str
) -> DataFrame:
    """Add a 0-based row number per ``partition_col`` value by numbering within each salt and adding its offset."""
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(row_id), lit(min(n_salts, sizing.MAX_TASKS)))
    )
    offset = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy("salt")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy(partition_col, "salt")
        .count()
        .select(partition_col, "salt", offset.alias("before"))
    )
    numbered_df = salted_df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(partition_col, "salt").orderBy(row_id)),
    )
    return numbered_df.join(offsets_df, [partition_col, "salt"]).withColumn(
        output_col, col("before") + col(output_col) - 1
    )
