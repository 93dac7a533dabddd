"""Row validation: checks add a reject reason, so invalid rows can be quarantined instead of silently dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

REJECT_REASON = "reject_reason"


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def with_reject_reason(rows: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Label each row with the name of its first matching reject condition, preserving any existing reason."""
    reason = first_matching_label(**reject_conditions)
    return rows.withColumn(
        REJECT_REASON,
        coalesce(REJECT_REASON, reason) if REJECT_REASON in rows.columns else reason,
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reject reason column."""
    return validated_df.where(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reasons."""
    return validated_df.where(col(REJECT_REASON).isNotNull())
