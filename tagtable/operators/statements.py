"""Cell-level statements on keyed tables, applied individually or in atomic batches.

A statement is a row with the key columns, a ``kind``, a ``cols`` array listing its target columns, and a value
column for each table column it may write. Writing null deletes the cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    col,
    lit,
    struct,
    when,
)

from tagtable.functions.columns import is_true
from tagtable.operators.binding import key_violations, type_violations
from tagtable.operators.skew import join_dimension
from tagtable.operators.validation import rejected, with_reject_reason
from tagtable.schema import INSERT_MARKER, TableSpec
from tagtable.scratch import materialize_if_large

INSERT = "insert"
UPDATE = "update"
DELETE_CELLS = "delete_cells"
DELETE_ROW = "delete_row"
KINDS = (INSERT, UPDATE, DELETE_CELLS, DELETE_ROW)


def validate_statements(statements: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a reject reason to statements with an invalid key, kind or value, or that target a key or unknown column."""
    kind, cols = col("kind"), col("cols")
    cell_violations = {
        reason: kind.isin(INSERT, UPDATE) & array_contains(cols, name) & violation
        for name in spec.cells
        for reason, violation in type_violations(statements, spec, [name]).items()
    }
    return with_reject_reason(
        statements,
        **key_violations(statements, spec),
        unknown_kind=~is_true(kind.isin(*KINDS)),
        changes_key=arrays_overlap(cols, lit(list(spec.key))),
        unknown_column=array_size(array_except(cols, lit(spec.cells))) > 0,
        **cell_violations,
    )


def reject_invalid_batches(validated: DataFrame, batch_column: str) -> DataFrame:
    """Reject every batch that contains an invalid statement. Its valid statements get the reason ``batch_refused``."""
    rejected_batches = materialize_if_large(
        rejected(validated).select(batch_column).distinct()
    ).withColumn("_refused", lit(True))
    flagged = join_dimension(validated, rejected_batches, [batch_column], "left")
    return with_reject_reason(flagged, batch_refused=col("_refused")).select(
        validated.columns
    )


def compact_statements(
    statements: DataFrame, spec: TableSpec, order_by: str | None = None
) -> DataFrame:
    """Compact valid statements to one row per key, using last-write-wins for each cell and the insert marker.

    Statements with the same ``order_by`` value (or all statements, if it is omitted) form a batch. Order within a
    batch is ignored: deletes take precedence over writes, and otherwise the highest value wins. Each cell is
    returned as a struct containing its ``value``, or null if no statement modified it.
    """
    kind = col("kind")
    position = (col(order_by) if order_by else lit(0)).alias("at")
    is_row_delete = kind == DELETE_ROW
    agg_exprs = []
    for name in spec.cells:
        input_value = (
            col(name)
            if name in statements.columns
            else lit(None).cast(spec.stored_type(name))
        )
        value = when(kind.isin(INSERT, UPDATE), input_value)
        write = struct(position, value.isNull().alias("clears"), value.alias("value"))
        agg_exprs.append(
            F.max(when(is_row_delete | array_contains("cols", name), write)).alias(name)
        )
    marker_write = struct(
        position, is_row_delete.alias("clears"), (~is_row_delete).alias("value")
    )
    agg_exprs.append(
        F.max(when(kind.isin(INSERT, DELETE_ROW), marker_write)).alias(INSERT_MARKER)
    )
    return statements.groupBy(*spec.key).agg(*agg_exprs)


def apply_cell_writes(
    table: DataFrame, writes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply compacted statements to a table. A missing insert marker column is added as true for existing rows."""
    if INSERT_MARKER not in table.columns:
        table = table.withColumn(INSERT_MARKER, lit(True))
    columns = [*spec.cells, INSERT_MARKER]
    write = col("_write")
    joined = table.join(
        writes.select(*spec.key, struct(*columns).alias("_write")),
        list(spec.key),
        "full",
    )
    updated = joined.withColumns(
        {
            name: when(write[name].isNull(), col(name)).otherwise(write[name]["value"])
            for name in columns
        }
    ).withColumn(INSERT_MARKER, is_true(INSERT_MARKER))
    row_exists = col(INSERT_MARKER)
    for name in spec.cells:
        row_exists |= col(name).isNotNull()
    return updated.where(row_exists).select(table.columns)
