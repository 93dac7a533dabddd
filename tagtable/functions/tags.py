"""Column expressions for tag lists and tag sets.

A tag set is an ``array<string>`` that is deduplicated, free of nulls, sorted by code point, and null when
empty, so set equality is the same as array equality. Tags are never trimmed or case-folded: the
empty string and ``" a"`` are valid, distinct tags.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    explode,
    expr,
    lit,
    md5,
    nullif,
    sort_array,
    split,
    to_json,
    unhex,
    when,
)

from tagtable.functions.columns import ColumnOrName, is_true, coalesce_zero

TAG_SEPARATOR = ","


def empty_tag_set() -> Column:
    """Return the empty tag set, which is stored as null."""
    return expr("CAST(NULL AS ARRAY<STRING>)")


def empty_if_null(tags: ColumnOrName) -> Column:
    """Replace null with an empty array, for array functions that propagate nulls."""
    return coalesce(tags, array())


def split_tags(text: ColumnOrName) -> Column:
    """Split a comma-separated string, preserving order, duplicates, whitespace and empty tokens."""
    return split(text, TAG_SEPARATOR)


def join_tags(tags: ColumnOrName) -> Column:
    """Join tags into the comma-separated feed format; null stays null."""
    return array_join(tags, TAG_SEPARATOR)


def null_if_empty(tags: Column) -> Column:
    """Replace an empty array with null; the inverse of ``empty_if_null``."""
    return nullif(tags, expr("CAST(array() AS ARRAY<STRING>)"))


def to_tag_set(tags: ColumnOrName) -> Column:
    """Normalize an array of tags into a tag set."""
    # array_except with [null] drops nulls and duplicates in one pass of generated code.
    cleaned = sort_array(array_except(empty_if_null(tags), _null_singleton_array()))
    if isinstance(tags, str):
        # The optimizer inlines this expression into downstream null checks. This form lets them skip the sort.
        return when(array_max(tags).isNotNull(), cleaned)
    return null_if_empty(cleaned)


def tag_union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the union of two tag sets."""
    return _sorted_or_null(array_union(empty_if_null(left), empty_if_null(right)))


def tag_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the tags in ``left`` that are not in ``right``."""
    return _sorted_or_null(array_except(left, empty_if_null(right)))


def tag_intersection(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the intersection of two tag sets."""
    return _sorted_or_null(array_intersect(left, right))


def tag_count(tags: ColumnOrName) -> Column:
    """Return the size of a tag set, or 0 for null."""
    return coalesce_zero(array_size(tags))


def set_id(tags: ColumnOrName) -> Column:
    """Return a 128-bit hash of a tag set, for use as a surrogate key."""
    return unhex(md5(to_json(tags)))


def explode_tags(tags: ColumnOrName = "tag") -> Column:
    """Explode into one row per tag, in a column named ``tag``."""
    # For a bare column Spark infers a non-empty filter, which would recompute the whole tag set.
    return explode(empty_if_null(tags)).alias("tag")


def explode_with_header(tags: ColumnOrName) -> Column:
    """Explode into one row per tag, preceded by a header row with a null tag.

    The header preserves records without tags, and provides a single row on which to count record-level
    values. The tags themselves must not be null.
    """
    return explode(concat(_null_singleton_array(), empty_if_null(tags)))


def has_tag(*target_tags: str, tags: ColumnOrName = "tag") -> Column:
    """Return whether the set contains any of ``target_tags``. Never null, so safe to use with ``&``, ``|``, ``~``."""
    return is_true(arrays_overlap(tags, lit(list(target_tags))))


def has_tag_prefix(
    prefix: str, *other_prefixes: str, tags: ColumnOrName = "tag"
) -> Column:
    """Return whether the set contains a tag that starts with any of the prefixes. Never null."""
    return is_true(
        exists(
            tags,
            lambda tag: reduce(
                operator.or_, map(tag.startswith, (prefix, *other_prefixes))
            ),
        )
    )


def _null_singleton_array() -> Column:
    return expr("array(CAST(NULL AS STRING))")


def _sorted_or_null(distinct_tags: Column) -> Column:
    return null_if_empty(sort_array(distinct_tags))
