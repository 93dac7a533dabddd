"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        sorted(_to_row_tuples(table), key=_sort_key_ignoring_floats)
        for table in (actual, expected)
    )
    actual_counts = Counter(map(_sort_key_ignoring_floats, actual_rows))
    expected_counts = Counter(map(_sort_key_ignoring_floats, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        floats_match = all(
            math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(row, expected_row, strict=True)
            if isinstance(a, float)
        )
        assert floats_match, f"{row} differs from {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _to_row_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key_ignoring_floats(row: tuple) -> str:
    return repr(["double" if isinstance(value, float) else value for value in row])
