"""Detect hot hash values that would cause skew if all their occurrences went to a single bucket."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

SCHEMA = "value long, occurrences long"

# At most this many values are collected and broadcast, at 16 bytes each.
MAX_HOT = 2**19

_CROWD = 3


def find_batch_duplicates(values: np.ndarray) -> pa.RecordBatch:
    """Return hot value candidates with their counts: the values that occur at least ``_CROWD`` times in a batch."""
    unique_values, counts = np.unique(values.view(np.int64), return_counts=True)
    return pa.record_batch({"value": unique_values, "occurrences": counts}).filter(
        counts >= _CROWD
    )


def select_hot_values(
    crowded: DataFrame, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent values, sorted by value, and their lower-bound counts, each at least ``min_count``."""
    totals_df = (
        crowded.groupBy("value")
        .agg(F.sum("occurrences").alias("total"))
        .where(col("total") >= min_count)
    )
    top_values = (
        totals_df.orderBy(desc("total"), "value")
        .limit(MAX_HOT)
        .toArrow()
        .sort_by("value")
    )
    return top_values["value"].to_numpy(), top_values["total"].to_numpy()


def find_hot_indices(hot: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``hot``, which must be sorted ascending, or -1 if it is absent."""
    indices = np.searchsorted(hot, values.view(np.int64))
    return np.where(
        (indices < len(hot)) & (np.append(hot, 0)[indices] == values.view(np.int64)),
        indices,
        -1,
    )
