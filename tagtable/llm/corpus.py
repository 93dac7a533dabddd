"""Standard corpus columns and helpers for transforming a corpus while preserving any extra columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tagtable.llm.runtime import prepare_executors, write_checkpoint

# Broadcast up to this many ids (eight bytes each) to avoid shuffling document text when filtering by id.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_batch_columns(
    df: DataFrame, batch_fn: Callable[..., pa.Array], schema: str, *input_cols: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` using ``batch_fn``, which maps each input batch to a struct array."""
    prepare_executors(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    result_col = temp_column_name(df, "result")
    # Marked nondeterministic only to stop the optimiser from inlining the UDF into a later filter and running it twice.
    batch_udf = arrow_udf(batch_fn, result_type).asNondeterministic()
    result_df = df.withColumn(result_col, batch_udf(*input_cols))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Checks the id column for duplicates first, to avoid shuffling document text when the ids are already unique.
    """
    non_null_id_df = docs.where(col("doc_id").isNotNull())
    if (
        non_null_id_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        return docs
    rows_df = non_null_id_df.select("doc_id", struct("*").alias("row"))
    deduped_df = rows_df.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return deduped_df.select("row.*").union(docs.where(col("doc_id").isNull()))


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_df``, using a null-safe anti join."""
    join_key = temp_column_name(docs, "key")
    ids_df = write_checkpoint(
        excluded_df.select(col("doc_id").alias(join_key)).distinct()
    )
    join_strategy = (
        "broadcast" if ids_df.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return docs.join(
        ids_df.hint(join_strategy), col("doc_id").eqNullSafe(col(join_key)), "left_anti"
    )
