"""Bucketed Parquet layout for table rows.

Rows are bucketed and sorted by the full primary key. The key is unique, so buckets stay balanced however large one
partition grows, and a merge or a bulk lookup shuffles only the incoming side, never the table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagtable import sizing
from tagtable.session import session_settings

# A table is rebucketed only when its target bucket count differs from the current one by at least this factor.
REBUCKET_FACTOR = 4


def generate_folder_name(kind: str) -> str:
    """Return a unique directory name, relative to the table root."""
    return f"{kind}/{uuid.uuid4().hex}"


def bucket_count(current: int | None, *inputs: DataFrame) -> int:
    """Return the bucket count for a table built from these inputs. Changing the count shuffles the whole table.

    An input of unknown size never changes the count. If it was large, the next write detects that from the table's size.
    """
    target = sizing.task_count(*inputs, at_least_if_unknown=current)
    is_within_tolerance = (
        current is not None
        and target / REBUCKET_FACTOR < current < target * REBUCKET_FACTOR
    )
    return current if is_within_tolerance else target


def write_buckets(
    rows: DataFrame, folder: str, key: Sequence[str], buckets: int
) -> None:
    """Write bucketed Parquet to a new directory. Rows already partitioned by bucket produce one file per bucket.

    If the input size is known, the shuffle partition count is set to the bucket count during the write. An aggregation
    by key then keeps its map-side combine and its output matches the bucketing, so Spark drops the repartition after it.
    """
    settings = (
        {}
        if sizing.get_input_bytes(rows) is None
        else {"spark.sql.shuffle.partitions": buckets}
    )
    with _temporary_table_name(rows.sparkSession) as table_name, session_settings(
        rows.sparkSession, settings
    ):
        rows.write.bucketBy(buckets, *key).sortBy(*key).saveAsTable(
            table_name, format="parquet", path=folder
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a Parquet directory as a bucketed table, so that Spark can use its bucketing."""
    key_columns = ", ".join(f"`{name}`" for name in key)
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since Spark reads bucketing metadata only from its catalog.

    The table is dropped on exit. Its files are left intact, and DataFrames created from it remain usable.
    """
    table_name = f"tagtable_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
