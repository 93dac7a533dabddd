"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

Totals are additive, so an update needs only the changed documents: an insert adds their counts, a delete subtracts
them, and a revision does both. The full corpus is never recounted.
"""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tagtable import sizing
from tagtable.functions.columns import coalesce_zero
from tagtable.llm import corpus
from tagtable.llm.arrays import flatten_strings, struct_array
from tagtable.llm.vocabulary import Vocabulary
from tagtable.sources import files

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [*(f"{name} string" for name in KEYS), *(f"{name} bigint" for name in MEASURES)]
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens`` and ``n_bytes`` for each row.

    Store these counts so that a document can later be deleted or revised without its old text. Null text counts as
    empty. Every row is counted, even if its id is null or duplicated.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return struct_array(
            n_tokens=np.diff(vocabulary.encode(texts)[1]),
            n_bytes=np.diff(flatten_strings(texts)[1]),
        )

    version = lit(vocabulary.version).alias("tokenizer_version")
    texts = sizing.repartition_if_small(
        docs.select(corpus.doc_id(), "source", "lang", version, corpus.sanitized_text())
    )
    return corpus.with_batch_columns(
        texts, count_batch, "n_tokens bigint, n_bytes bigint", col("text")
    ).drop("text")


def inserts(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their counts."""
    return _to_signed_deltas(counts_df, +1)


def deletion_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts_df, -1)


def revision_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones. A revision may also change the source or language."""
    return deletion_deltas(before_df).union(inserts(after_df))


class TokenRollup:
    """Token totals persisted in a directory on shared storage. Assumes a single writer at a time.

    Each commit writes the new totals and renames them to a path containing the commit number and the hashed batch id.
    A batch is therefore applied and recorded atomically, and a failed job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if its id was already committed.

        A null source or language forms its own group, and groups whose totals are all zero are dropped. Batches are
        commutative, so a delete that arrives before its insert leaves negative totals until the insert is applied.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        if any(name.endswith(batch_hash) for name in commits):
            return False
        combined_df = reduce(DataFrame.unionByName, deltas, self._totals_after(commits))
        totals_df = combined_df.groupBy(*KEYS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        is_nonzero = greatest(*map(F.abs, MEASURES)) > 0
        files.publish_parquet_once(
            totals_df.where(is_nonzero),
            f"{self.folder}/{len(commits):010d}-{batch_hash}",
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` per group. Empty before the first commit."""
        return self._totals_after(self._commits())

    def _totals_after(self, commits: list[str]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], _SCHEMA).limit(0)
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/{commits[-1]}")

    def _commits(self) -> list[str]:
        return files.list_visible_names(self.spark, self.folder)


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    measures = lit(1), coalesce_zero("n_tokens"), coalesce_zero("n_bytes")
    signed_measures = (sign * measure.cast("bigint") for measure in measures)
    return counts_df.select(
        *(col(name).cast("string") for name in KEYS), *signed_measures
    ).toDF(*KEYS, *MEASURES)
