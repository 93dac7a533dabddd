"""A blocked Bloom filter over a table's keys, stored as a table so that it never has to fit on one machine.

A key hashes to one block of four 64-bit words and sets two bits in each. With sixteen keys per block, the filter takes
about 2.5 bytes per key, including block ids, and has a false positive rate of about 1 in 500.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tagtable import sizing
from tagtable.functions.columns import is_true
from tagtable.sources import files

KEYS_PER_BLOCK = 16
WORD_COLUMNS = tuple(f"word_{word_index}" for word_index in range(4))

_BLOCKS_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *WORD_COLUMNS))
_BIT_INDEX_WIDTH = 6


def write_key_filter(devices: DataFrame, path: str) -> None:
    """Build a Bloom filter over the ``did`` column and write it to a new directory."""
    n_blocks = max(1, math.ceil(devices.count() / KEYS_PER_BLOCK))
    words = [bit_or(mask).alias(name) for name, mask in _build_bit_masks().items()]
    blocks = devices.groupBy(_block(n_blocks).alias("block")).agg(*words)
    blocks.coalesce(sizing.task_count(devices)).write.option(
        "parquet.enable.dictionary", False
    ).parquet(path)
    files.write_text_atomically(
        devices.sparkSession, json.dumps({"blocks": n_blocks}), f"{path}/_filter.json"
    )


def probe_key_filter(keys: DataFrame, path: str) -> DataFrame:
    """Return each distinct ``did`` with ``maybe_stored``, using only the filter. There are no false negatives."""
    spark = keys.sparkSession
    n_blocks = json.loads(files.read_text(spark, f"{path}/_filter.json"))["blocks"]
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    probes = keys.select("did").distinct().withColumn("block", _block(n_blocks))
    all_bits_set = least(
        *(
            col(name).bitwiseAND(mask) == mask
            for name, mask in _build_bit_masks().items()
        )
    )
    return probes.join(sizing.broadcast_if_small(blocks), "block", "left").select(
        "did", is_true(all_bits_set).alias("maybe_stored")
    )


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64("did"), lit(n_blocks))


def _build_bit_masks() -> dict[str, Column]:
    """Build a two-bit mask for each word by splitting a second hash into eight 6-bit offsets."""
    offsets_hash = xxhash64(lit("places"), "did")

    def bit_mask_expr(index: int) -> Column:
        offset = shiftrightunsigned(offsets_hash, index * _BIT_INDEX_WIDTH).bitwiseAND(
            2**_BIT_INDEX_WIDTH - 1
        )
        return call_function("shiftleft", lit(1).cast("bigint"), offset.cast("int"))

    return {
        name: bit_mask_expr(2 * i).bitwiseOR(bit_mask_expr(2 * i + 1))
        for i, name in enumerate(WORD_COLUMNS)
    }
