"""Helpers for building small test inputs and inspecting query plans."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEVICES_SCHEMA = "did string, tag array<string>, os int"
FEED_SCHEMA = "seq bigint, did string, tags string, os bigint"
MIXED_FEED_SCHEMA = "seq bigint, op string, did string, tags string, os bigint"


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_text(path: Path, text: str) -> str:
    """Write one UTF-8 file, preserving line endings, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_device_tag_sets(data_dir: str) -> dict[str, frozenset[str]]:
    """Read each device's set of non-null tags without Spark, omitting devices that have none."""
    rows = pq.read_table(f"{data_dir}/device_tags.parquet").to_pylist()
    tags_by_device = {row["did"]: frozenset(row["tag"] or []) - {None} for row in rows}
    return {did: tags for did, tags in tags_by_device.items() if tags}


def get_folder_size_bytes(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
