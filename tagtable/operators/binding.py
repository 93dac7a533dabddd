"""Validate raw values against a table's schema and cast them to its column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, isnull, when

from tagtable.functions.columns import is_true
from tagtable.functions.tags import to_tag_set
from tagtable.functions.values import INTEGER_PATTERN, parse_blob, parse_uuid
from tagtable.operators.validation import with_reject_reason
from tagtable.schema import BLOB, TEXT_SET, UUID, VARINT, SchemaError, TableSpec

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal(38,0)", VARINT)


def bind_by_position(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename the input columns to the table's visible columns, by position."""
    if len(df.columns) != len(spec.visible):
        raise SchemaError(
            f"tuples of {len(df.columns)} values do not fit the columns {spec.visible}"
        )
    return df.toDF(*spec.visible)


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's columns, where present, to their storage types. Callers should validate the rows first."""
    return df.withColumns(
        {
            name: _cast_to_stored_type(name, source_type, spec)
            for name, source_type in df.dtypes
            if name in spec.columns
        }
    )


def type_violations(
    df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> dict[str, Column]:
    """Return a type-mismatch condition, keyed ``bad_<column>``, for each listed column that is present."""
    source_types = dict(df.dtypes)
    return {
        f"bad_{name}": _is_type_mismatch(name, source_types[name], spec)
        for name in columns
        if name in source_types
    }


def key_violations(
    df: DataFrame, spec: TableSpec, key: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return conditions that flag missing values and type mismatches in the primary key or the given key prefix."""
    key = key or spec.key
    missing = [name for name in key if name not in df.columns]
    if missing:
        raise SchemaError(f"the rows lack the key columns {missing}")
    violations = {f"no_{name}": col(name).isNull() for name in key}
    if spec.columns[spec.partition_key] == "text":
        violations[f"no_{spec.partition_key}"] |= (
            col(spec.partition_key).cast("string") == ""
        )
    return violations | type_violations(df, spec, key)


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a reject reason to rows with an incomplete key or a type mismatch."""
    return with_reject_reason(
        df, **key_violations(df, spec), **type_violations(df, spec, spec.cells)
    )


def _cast_to_stored_type(name: str, source_type: str, spec: TableSpec) -> Column:
    """Cast a column to its storage type, returning null for values that cannot be converted."""
    value = col(name)
    declared_type = spec.columns[name]
    if declared_type == UUID:
        return parse_uuid(value)
    if declared_type == TEXT_SET:
        return to_tag_set(value.cast("array<string>"))
    if declared_type == BLOB and source_type == "string":
        return parse_blob(value)
    if declared_type in _INTEGER_TYPES and source_type not in _INTEGER_TYPES:
        # A plain cast would silently truncate the fractional part.
        is_integer = (
            value.rlike(INTEGER_PATTERN) if source_type == "string" else value % 1 == 0
        )
        value = when(is_integer, value)
    return value.try_cast(spec.stored_type(name))


def _is_type_mismatch(name: str, source_type: str, spec: TableSpec) -> Column:
    if spec.columns[name] == TEXT_SET:
        return is_true(exists(col(name).cast("array<string>"), isnull))
    return (
        col(name).isNotNull() & _cast_to_stored_type(name, source_type, spec).isNull()
    )
