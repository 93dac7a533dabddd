"""Helpers shared by the column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Treat a string as a column name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Coalesce a nullable boolean to false, for example after an outer join."""
    return coalesce(flag, lit(False))


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with zero in a numeric column."""
    return coalesce(number, lit(0))


def deterministic_uniform(*cols: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1).

    Unlike ``rand``, this gives a row the same value when a task is retried.
    """
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
