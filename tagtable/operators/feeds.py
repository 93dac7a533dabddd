"""Load modes, and the validation and normalisation of feed records."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    lower,
    struct,
    try_element_at,
    when,
)

from tagtable.functions.columns import ColumnOrName, as_column
from tagtable.functions.ids import canonical_id, is_valid_id
from tagtable.functions.tags import split_tags
from tagtable.functions.values import exceeds_int32, narrow_os
from tagtable.operators.skew import join_dimension
from tagtable.operators.validation import filter_valid_rows, with_reject_reason

UPSERT = "upsert"
APPEND = "append"
REMOVE = "remove"
OVERWRITE = "overwrite"

# Maps lowercase tag set operation names to load modes.
SET_OPERATIONS = {
    "append": APPEND,
    "add": APPEND,
    "remove": REMOVE,
    "overwrite": OVERWRITE,
}
MODES = {UPSERT: UPSERT, **SET_OPERATIONS}

# The default api_type. Runs with this type upsert whole rows and ignore the operation flag.
DATAFRAME_API = "dataframe"

# Ordering column for a device's records; the highest value is the latest. Any orderable type, including structs.
POSITION = "position"

# The minimum integer position, representing the initial state before any record is applied.
MIN_POSITION = -(2**63)


def parse_mode(name: str) -> str:
    """Parse a case-insensitive load mode name."""
    if name.lower() not in MODES:
        raise ValueError(f"unknown load mode {name!r}; expected one of {sorted(MODES)}")
    return MODES[name.lower()]


def mode_from_flags(api_type: str | None, operation: str | None) -> str | None:
    """Return the load mode for a run's flags, or None if no mode matches."""
    if api_type is None or api_type.lower() == DATAFRAME_API:
        return UPSERT
    return SET_OPERATIONS.get((operation or "").lower())


def parse_operation_expr(operation: ColumnOrName) -> Column:
    """Map a case-insensitive operation name to its load mode, or null if it is unknown."""
    mode_map = create_map(*map(lit, chain.from_iterable(SET_OPERATIONS.items())))
    return try_element_at(mode_map, lower(operation))


def mode_from_flags_expr(api_type: ColumnOrName, operation: ColumnOrName) -> Column:
    """Build the column expression equivalent of ``mode_from_flags``."""
    is_upsert = as_column(api_type).isNull() | (lower(api_type) == DATAFRAME_API)
    return when(is_upsert, UPSERT).otherwise(parse_operation_expr(operation))


def check_feed(feed: DataFrame, mode: str) -> DataFrame:
    """Add a reject reason to records that are invalid for the load mode. Only upserts allow a null OS code."""
    violations = {"no_did": ~is_valid_id("did"), "os_range": exceeds_int32("os")}
    if mode != UPSERT:
        violations["no_os"] = col("os").isNull()
    return with_reject_reason(feed, **violations)


def validate_mutations(feed: DataFrame) -> DataFrame:
    """Add a reject reason to invalid records in a mixed feed, where ``op`` specifies each record's operation."""
    return with_reject_reason(
        check_feed(feed, APPEND), unknown_op=parse_operation_expr("op").isNull()
    )


def normalize_feed(feed: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Normalise feed records to ``did`` (key), ``tag`` (array) and ``os`` (int32), plus the ``keep`` columns.

    Run ``check_feed`` first to flag records whose OS code is out of range.
    """
    return feed.select(
        canonical_id("did").alias("did"),
        split_tags("tags").alias("tag"),
        narrow_os("os").alias("os"),
        *keep,
    )


def build_mutation_log(
    feed: DataFrame, order_by: Sequence[str] = ("seq",), keep: Sequence[str] = ()
) -> DataFrame:
    """Build a log of ``did``, ``tag``, ``os``, ``op`` and ``position`` from the valid records of a mixed feed."""
    position = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    valid = filter_valid_rows(validate_mutations(feed))
    return normalize_feed(
        valid, parse_operation_expr("op").alias("op"), position.alias(POSITION), *keep
    )


def get_tag_assignments(feed: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Return a mixed feed's normalised append and overwrite records with valid ids, regardless of OS code."""
    return normalize_feed(
        feed.where(
            is_valid_id("did") & parse_operation_expr("op").isin(APPEND, OVERWRITE)
        ),
        *keep,
    )


def join_run_metadata(
    feed: DataFrame, runs: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join run columns to feed records. Uses a skew-aware join because a single run may dominate the feed."""
    return join_dimension(
        feed, runs.select("run_id", *columns), ["run_id"], how, identity=["seq"]
    )
