"""Validation and conversion for column types with no direct Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, substr, unhex, when

from tagtable.functions.columns import ColumnOrName, as_column, is_true

# Patterns for literals. \z, unlike $, does not accept a trailing newline.
UUID_PATTERN = (
    r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)
BLOB_PATTERN = r"\A0x[0-9a-fA-F]*\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def exceeds_int32(number: ColumnOrName) -> Column:
    """Return whether a number is outside the signed 32-bit range; false for null."""
    return is_true(~as_column(number).between(INT32_MIN, INT32_MAX))


def narrow_os(os: ColumnOrName) -> Column:
    """Cast a feed's OS code to the stored 32-bit integer type. Overflow returns null instead of wrapping."""
    return as_column(os).try_cast("int")


def parse_uuid(text: ColumnOrName) -> Column:
    """Normalize an 8-4-4-4-12 UUID to lowercase, or return null if it is invalid."""
    return when(as_column(text).rlike(UUID_PATTERN), lower(text))


def parse_blob(text: ColumnOrName) -> Column:
    """Decode a ``0x`` literal with an even number of hex digits to bytes, or return null if it is invalid."""
    text = as_column(text)
    is_blob = text.rlike(BLOB_PATTERN) & (length(text) % 2 == 0)
    return when(is_blob, unhex(substr(text, lit(3))))
