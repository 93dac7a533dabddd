"""Row-level operations on keyed tables: upserts, deletes by key or key prefix, and diffs."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size, struct, when

from tagtable.functions.columns import is_true
from tagtable.operators.binding import key_violations, type_violations
from tagtable.operators.ordering import OrderedGroups
from tagtable.operators.skew import join_dimension
from tagtable.operators.validation import first_matching_label, with_reject_reason
from tagtable.schema import INSERT_MARKER, TableSpec
from tagtable.scratch import materialize_if_large

INSERT = "insert"
DELETE = "delete"


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` and breaking ties by the highest values.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    sort_columns = sorted(
        (name for name in rows.columns if name not in key),
        key=lambda name: name != order_by,
    )
    if not sort_columns:
        return rows.distinct()
    latest = rows.groupBy(*key).agg(F.max(struct(*sort_columns)).alias("_winner"))
    return latest.select(*key, "_winner.*").select(rows.columns)


def upsert_rows(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``rows``, which must be unique by key. Incoming values, including nulls, overwrite existing ones.

    Columns missing from ``rows`` keep their existing values, or are null for new rows.
    """
    update_columns = [
        name
        for name in table.columns
        if name in rows.columns and name not in (*key, INSERT_MARKER)
    ]
    new = col("_new")
    incoming = rows.select(
        *key, struct(*update_columns, lit(True).alias(INSERT_MARKER)).alias("_new")
    )
    updates = {
        name: when(new.isNull(), col(name)).otherwise(new[name])
        for name in table.columns
        if name in (*update_columns, INSERT_MARKER)
    }
    return (
        table.join(incoming, list(key), "full")
        .withColumns(updates)
        .select(table.columns)
    )


def filter_keys_by_prefix(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the keys that match any row of ``prefixes``, whose columns must be the leading key columns."""
    return join_dimension(
        keys, materialize_if_large(prefixes.distinct()), prefixes.columns, "left_semi"
    )


def delete_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose full key appears in ``keys``."""
    return table.join(keys, keys.columns, "left_anti").select(table.columns)


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two table snapshots and return the changed keys with ``change_kind`` and ``changed_columns``.

    Rows and columns missing from either snapshot are treated as null values.
    """
    value_columns = [
        name
        for name in dict.fromkeys(after.columns + before.columns)
        if name not in key
    ]

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        values = (
            col(name) if name in rows.columns else lit(None).alias(name)
            for name in value_columns
        )
        return rows.select(*key, struct(*values).alias(alias))

    old, new = col("_old"), col("_new")
    changed = array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in value_columns))
    )
    kind = first_matching_label(
        insert=old.isNull(), delete=new.isNull(), update=size(changed) > 0
    )
    joined = pack_values(before, "_old").join(
        pack_values(after, "_new"), list(key), "full"
    )
    return joined.where(kind.isNotNull()).select(
        *key, kind.alias("change_kind"), changed.alias("changed_columns")
    )


def validate_row_writes(writes: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a reject reason to invalid rows in a write log, where ``kind`` must be insert or delete.

    Inserts require the full key. Deletes require the partition key and may include leading clustering columns.
    """
    is_insert = col("kind") == INSERT
    key_gaps = [
        col(first).isNull() & col(second).isNotNull()
        for first, second in pairwise(spec.key)
    ]
    common_violations = key_violations(
        writes, spec, [spec.partition_key]
    ) | type_violations(writes, spec, spec.clustering)
    insert_violations = key_violations(writes, spec) | type_violations(
        writes, spec, spec.cells
    )
    return with_reject_reason(
        writes,
        unknown_kind=~is_true(col("kind").isin(INSERT, DELETE)),
        **common_violations,
        **{
            reason: is_insert & violation
            for reason, violation in insert_violations.items()
            if reason not in common_violations
        },
        skips_key_column=reduce(operator.or_, key_gaps, lit(False)),
    )


def replay_row_writes(
    table: DataFrame, writes: DataFrame, spec: TableSpec, order_by: str
) -> DataFrame:
    """Apply a validated, ordered log of full-row inserts and key-prefix deletes to a table.

    A row is kept if its latest insert is newer than every matching delete; existing rows are treated as older than the
    log. A delete is a tombstone whose key is padded with nulls, so it sorts just before the rows it covers and can be
    forward-filled to them in a single scan in key order.
    """
    key, position = spec.key, col(order_by)
    write_log = writes.select(
        (col("kind") == DELETE).alias("_deletes"), *spec.visible, order_by
    )
    write_log = write_log.withColumn(INSERT_MARKER, lit(True))
    rows = get_latest_per_key(
        write_log.unionByName(table, allowMissingColumns=True), key, order_by
    )
    is_deleted = is_true("_deletes")
    if spec.clustering:
        partitions = OrderedGroups.of_any_size(
            rows, [spec.partition_key], spec.clustering
        )
        for prefix_length in range(1, len(key)):
            prefix = struct(*key[:prefix_length])
            name = f"_delete_{prefix_length}"
            is_tombstone = (
                col(key[prefix_length - 1]).isNotNull()
                & col(key[prefix_length]).isNull()
            )
            partitions = partitions.latest(
                name,
                when(
                    is_tombstone, struct(prefix.alias("prefix"), position.alias("at"))
                ),
            )
            is_deleted |= is_true(col(name)["prefix"] == prefix) & ~is_true(
                position > col(name)["at"]
            )
        rows = partitions.rows
    return rows.where(~is_deleted).select(table.columns)
