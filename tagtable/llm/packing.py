"""Pack tokenized documents into as few training sequences as possible, splitting only those longer than a sequence."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tagtable import sizing
from tagtable.llm import corpus
from tagtable.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from tagtable.llm.bin_completion import pack_bins
from tagtable.llm.runtime import prepare_executors, write_checkpoint
from tagtable.llm.vocabulary import ID_TYPE, Vocabulary

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

CHUNKS_PER_POOL = 100_000
STEPS_PER_CHUNK = 8

_MIN_STEPS = 50_000


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    A null or empty text yields only ``eos_token_id``. Each row is chunked independently, even if its id is null or
    duplicated.
    """
    prepare_executors(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = vocabulary.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = (
                doc_lengths[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = sizing.repartition_if_small(
        docs.select(corpus.doc_id(), corpus.sanitized_text())
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = CHUNKS_PER_POOL,
    steps_per_chunk: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` in that sequence, based on its ``length``.

    Rows are hash-partitioned into pools of about ``pool_pieces`` rows, regardless of their lengths or ids, and each
    pool is packed by bin completion in its own task. Only the lengths are shuffled to that task, not the payload. The
    search stops after ``steps_per_chunk`` steps per row and keeps the best packing found, which never uses more
    sequences than best-fit decreasing.

    Every row is packed, including duplicates. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    prepare_executors(chunks.sparkSession)
    row_id_col = corpus.temp_column_name(chunks, "row")
    length = col("length").cast("bigint")
    checkpointed = write_checkpoint(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    n_rows, n_valid = checkpointed.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_rows:
        raise ValueError(f"{n_rows - n_valid} lengths are not between 1 and {capacity}")
    n_pools = max(1, math.ceil(n_rows / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
        bins = pack_bins(
            pool["length"].to_pylist(),
            capacity,
            max(_MIN_STEPS, steps_per_chunk * len(pool)),
        )
        sizes = np.concatenate(bins)
        counts = np.array([len(items) for items in bins])
        bin_indices = np.repeat(np.arange(len(bins)), counts)
        cumulative_sizes = lengths_to_offsets(sizes)
        offsets = (
            cumulative_sizes[:-1]
            - cumulative_sizes[lengths_to_offsets(counts)[bin_indices]]
        )
        size_order = np.argsort(sizes, kind="stable")
        sequence_ids = bin_indices[size_order] * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {
                row_id_col: pool["row"],
                "sequence_id": sequence_ids,
                "offset": offsets[size_order],
            }
        )

    pooled = checkpointed.select(
        pmod(xxhash64(row_id_col), lit(n_pools)).cast("int"), row_id_col, length
    )
    pools = pooled.toDF("pool", "row", "length").repartitionById(
        min(n_pools, sizing.MAX_TASKS), "pool"
    )
    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_col} long, sequence_id long, offset long"
    )
    return checkpointed.join(assignments.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its chunks' ``doc_ids`` and ``lengths`` for attention masks."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
