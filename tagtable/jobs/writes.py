"""Bulk writes for any keyed table. Each validates its input, quarantines invalid rows and commits one version."""

from functools import partial

from pyspark.sql import DataFrame

from tagtable.jobs.intake import quarantine_rejects
from tagtable.operators.binding import (
    bind_by_position,
    validate_rows,
    conform_types,
    key_violations,
)
from tagtable.operators.rows import (
    validate_row_writes,
    delete_rows,
    filter_keys_by_prefix,
    get_latest_per_key,
    replay_row_writes,
    upsert_rows,
)
from tagtable.operators.statements import (
    apply_cell_writes,
    validate_statements,
    compact_statements,
    reject_invalid_batches,
)
from tagtable.operators.validation import filter_valid_rows, with_reject_reason
from tagtable.schema import SchemaError
from tagtable.store import KeyedTable
from tagtable.store.versions import Version


def insert_rows(
    table: KeyedTable,
    df: DataFrame,
    order_by: str | None = None,
    *,
    strict: bool = False,
) -> Version:
    """Upsert rows, matching the table's columns by name and casting to their declared types.

    Rows are deduplicated by key, keeping the entire row with the highest ``order_by``. Columns missing from the input
    keep their existing values.
    """
    spec = table.spec
    validated_df = validate_rows(df, spec)
    intake = quarantine_rejects(table, validated_df, strict)
    selected_cols = [
        name for name in df.columns if name in spec.visible or name == order_by
    ]
    latest_df = get_latest_per_key(
        conform_types(filter_valid_rows(validated_df).select(selected_cols), spec),
        spec.key,
        order_by,
    )
    return table.merge(
        latest_df, partial(upsert_rows, key=spec.key), intake.commit("insert")
    )


def save_by_position(
    table: KeyedTable, df: DataFrame, *, strict: bool = True
) -> Version:
    """Upsert rows, matching columns by position. A column count mismatch fails the write.

    A row with a missing key or an incompatible value fails the write if ``strict`` and is quarantined otherwise.
    """
    return insert_rows(table, bind_by_position(df, table.spec), strict=strict)


def delete_by_key(table: KeyedTable, keys: DataFrame) -> Version:
    """Delete the rows with the given keys. A key prefix deletes all rows that match it."""
    spec = table.spec
    prefix = [name for name in spec.key if name in keys.columns]
    if not prefix or prefix != spec.key[: len(prefix)]:
        raise SchemaError(
            f"a delete needs a leading part of the key {spec.key}, not {prefix}"
        )
    validated_df = with_reject_reason(keys, **key_violations(keys, spec, prefix))
    intake = quarantine_rejects(table, validated_df)
    valid_keys_df = conform_types(filter_valid_rows(validated_df).select(prefix), spec)
    delete_keys_df = (
        valid_keys_df.distinct()
        if prefix == spec.key
        else filter_keys_by_prefix(table.read().select(spec.key), valid_keys_df)
    )
    return table.merge(delete_keys_df, delete_rows, intake.commit("delete"))


def replay_writes(table: KeyedTable, writes: DataFrame, order_by: str) -> Version:
    """Apply an ordered log of full-row inserts and row, key-prefix or partition deletes."""
    spec = table.spec
    validated_df = validate_row_writes(writes, spec)
    intake = quarantine_rejects(table, validated_df)
    replay = partial(
        replay_row_writes,
        writes=conform_types(filter_valid_rows(validated_df), spec),
        spec=spec,
        order_by=order_by,
    )
    return table.rewrite(replay, intake.commit("replay_writes"))


def run_statements(
    table: KeyedTable, statements_df: DataFrame, order_by: str
) -> Version:
    """Apply statements individually, in order. Invalid statements are quarantined without affecting the others."""
    return _apply_statements(
        table, validate_statements(statements_df, table.spec), order_by
    )


def run_batches(table: KeyedTable, statements_df: DataFrame, batch_col: str) -> Version:
    """Apply atomic batches ordered by ``batch_col``. A batch with any invalid statement is quarantined in full."""
    return _apply_statements(
        table,
        reject_invalid_batches(
            validate_statements(statements_df, table.spec), batch_col
        ),
        batch_col,
    )


def run_batch(
    table: KeyedTable, statements_df: DataFrame, *, strict: bool = True
) -> Version:
    """Apply all statements as one atomic batch, or raise ``InvalidInputError`` and apply none.

    Without ``strict``, invalid statements are quarantined with a reject reason and the rest form the batch.
    """
    return _apply_statements(
        table, validate_statements(statements_df, table.spec), None, strict
    )


def _apply_statements(
    table: KeyedTable,
    validated_df: DataFrame,
    order_by: str | None,
    strict: bool = False,
) -> Version:
    spec = table.spec
    intake = quarantine_rejects(table, validated_df, strict)
    writes = compact_statements(
        conform_types(filter_valid_rows(validated_df), spec), spec, order_by
    )
    return table.merge(
        writes, partial(apply_cell_writes, spec=spec), intake.commit("statements")
    )
