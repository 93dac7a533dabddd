"""Lookups on keyed tables: by key, key prefix or range, by value, and in bulk from id lists."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tagtable import sizing
from tagtable.functions.columns import is_true
from tagtable.functions.ids import is_id_line, lookup_key
from tagtable.functions.tags import tag_count
from tagtable.operators.ordering import OrderedGroups
from tagtable.operators.skew import join_dimension
from tagtable.schema import TEXT_SET, UUID, SchemaError, TableSpec
from tagtable.scratch import materialize, materialize_if_large

# An id requested more often than this in one list is a hot key; its results are split into chunks across tasks.
MAX_REPEATS_PER_ROW = 1_000


@dataclass(frozen=True)
class Bound:
    """A range bound on one or more consecutive clustering columns, compared lexicographically."""

    values: Sequence[object]
    inclusive: bool = True


@dataclass(frozen=True)
class KeyRange:
    """A clustering key ``prefix`` with optional bounds on the next columns, in one ``partition`` (or all if None)."""

    partition: object = None
    prefix: Sequence[object] = ()
    lower: Bound | None = None
    upper: Bound | None = None

    def condition(self, spec: TableSpec, any_case: bool = False) -> Column:
        """Build a predicate from simple comparisons so it can be pushed down to the Parquet scan.

        Use ``any_case`` for raw writes: it matches uuids in any letter case, but may return false positives.
        """
        bounds = {operator.gt: self.lower, operator.lt: self.upper}
        range_columns = spec.clustering[len(self.prefix) :]
        bounds_valid = all(
            0 < len(bound.values) <= len(range_columns)
            for bound in bounds.values()
            if bound
        )
        if len(self.prefix) > len(spec.clustering) or not bounds_valid:
            raise SchemaError(
                f"the prefix and the bounds do not fit the clustering columns {spec.clustering}"
            )
        equality_values = dict(zip(spec.clustering, self.prefix, strict=False))
        if self.partition is not None:
            equality_values[spec.partition_key] = self.partition
        raw_uuid_columns = {
            name for name in spec.key if any_case and spec.columns[name] == UUID
        }

        def build_equality_predicate(name: str) -> Column:
            value = to_stored_literal(spec, name, equality_values[name])
            return (
                col(name).between(F.upper(value), value)
                if name in raw_uuid_columns
                else col(name) == value
            )

        range_predicates = [
            _build_bound_predicate(spec, range_columns, bound, compare)
            for compare, bound in bounds.items()
            if bound and raw_uuid_columns.isdisjoint(range_columns[: len(bound.values)])
        ]
        return reduce(
            operator.and_,
            [*map(build_equality_predicate, equality_values), *range_predicates],
            lit(True),
        )


def read_ranges(
    table: DataFrame, spec: TableSpec, ranges: Mapping[str, KeyRange]
) -> DataFrame:
    """Read multiple key ranges in one scan. Each row is returned once per matching range, named in ``read_name``."""
    conditions = {name: key_range.condition(spec) for name, key_range in ranges.items()}
    names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return table.where(reduce(operator.or_, conditions.values())).select(
        explode(names).alias("read_name"), "*"
    )


def build_key_predicate(spec: TableSpec, values: Sequence[object]) -> Column:
    """Build an equality predicate on the partition key and any leading clustering columns covered by ``values``."""
    if not 1 <= len(values) <= len(spec.key):
        raise SchemaError(
            f"expected values for a leading part of the key {list(spec.key)}, got {len(values)}"
        )
    condition = lit(True)
    for name, value in zip(spec.key, values, strict=False):
        condition &= col(name) == to_stored_literal(spec, name, value)
    return condition


def to_stored_literal(spec: TableSpec, name: str, value: object) -> Column:
    """Convert a column value or set element to a literal in its stored representation."""
    literal = lit(value).cast(spec.value_type(name))
    return F.lower(literal) if spec.columns[name] == UUID else literal


def filter_by_value(
    table: DataFrame, spec: TableSpec, name: str, value: object
) -> DataFrame:
    """Return rows whose column equals the value or, for a set column, contains it. No index is required."""
    spec.require_column(name)
    literal = to_stored_literal(spec, name, value)
    return table.where(
        array_contains(name, literal)
        if spec.columns[name] == TEXT_SET
        else col(name) == literal
    )


def lookup_by_value(table: DataFrame, index: DataFrame, values: DataFrame) -> DataFrame:
    """Return rows whose indexed column matches any of the values, without duplicating rows.

    ``values`` has a single column with the same name as the indexed column, and may be as large as the table.
    """
    (indexed_column,) = values.columns
    key = [column for column in index.columns if column != indexed_column]
    matches = join_dimension(
        index,
        materialize_if_large(values.dropna().distinct()),
        [indexed_column],
        "left_semi",
    )
    return table.join(matches.select(*key), key, "left_semi")


def rank_by_clustering_order(
    table: DataFrame, spec: TableSpec, output_column: str = "entry_no"
) -> DataFrame:
    """Add a 1-based row number within each partition, ordered by the clustering columns."""
    partitions = OrderedGroups.of_any_size(
        table, [spec.partition_key], spec.clustering or spec.key
    )
    return partitions.numbered(output_column).rows


def preview(table: DataFrame, key: Sequence[str], num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows in key order. Each task keeps only its top N rows, avoiding a full sort."""
    return table.orderBy(*key).limit(num_rows)


def parse_lookup_requests(lines: DataFrame) -> DataFrame:
    """Parse id list lines into requests (``list_name``, ``did``), skipping lines too short to be an id."""
    return lines.where(is_id_line("line")).select(
        "list_name", lookup_key("line").alias("did")
    )


def count_requests(requests: DataFrame) -> DataFrame:
    """Count requests per list and id as ``n_lines``, so even a hot id is joined only once per list."""
    return requests.groupBy("list_name", "did").agg(count("*").alias("n_lines"))


def join_devices(devices: DataFrame, requests: DataFrame, *columns: str) -> DataFrame:
    """Left join pre-aggregated requests to devices on ``did``, adding ``found`` and the given device columns."""
    device_rows = devices.select("did", lit(True).alias("found"), *columns)
    if sizing.is_small(requests) and not sizing.is_small(devices):
        # An outer join cannot broadcast its preserved side, so pre-filter the table with a broadcast semi join.
        device_rows = device_rows.join(
            broadcast(requests.select("did")), "did", "left_semi"
        )
    joined = requests.join(device_rows, "did", "left")
    return joined.select(*requests.columns, is_true("found").alias("found"), *columns)


def bulk_lookup(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``found``, ``tag`` and ``n_tags`` for every request, including duplicates.

    A stored device without tags counts as found. Requests are deduplicated for the lookup and expanded afterwards.
    """
    if sizing.is_small(requests):
        return _explode_requests(
            _split_request_counts(lookup_distinct_requests(devices, requests))
        )
    counts = materialize(count_requests(requests))
    results = join_devices(devices, counts.where(~_is_hot_key()), "tag")
    hot_counts = materialize(counts.where(_is_hot_key()))
    if not hot_counts.isEmpty():
        results = results.union(
            _repartition_results(
                join_devices(devices, hot_counts, "tag"), sizing.task_count(requests)
            )
        )
    return _explode_requests(results)


def lookup_distinct_requests(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one result per list and id, with ``n_lines`` (the request count), ``found`` and ``tag``."""
    return join_devices(devices, count_requests(requests), "tag")


def expand_lookup_results(results: DataFrame, num_partitions: int) -> DataFrame:
    """Expand stored distinct results to one row per request. Only hot ids are shuffled, into ``num_partitions``."""
    return _explode_requests(
        results.where(~_is_hot_key()).union(
            _repartition_results(results.where(_is_hot_key()), num_partitions)
        )
    )


def find_unmatched_ids(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each list's ids that have no matching device, with their request counts."""
    return (
        join_devices(devices, count_requests(requests))
        .where(~col("found"))
        .drop("found")
    )


def exclude_listed_devices(devices: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop devices that appear in an id list, matching case-insensitively."""
    return _join_ignoring_case(devices, lines, "left_anti")


def get_listed_device_keys(devices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``did`` of each device in an id list, matching case-insensitively. No other column is read."""
    return _join_ignoring_case(devices.select("did"), lines, "left_semi")


def _join_ignoring_case(devices: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    ids = materialize_if_large(
        lines.where(is_id_line("line"))
        .select(F.lower("line").alias("_folded"))
        .distinct()
    )
    with_join_key = devices.withColumn("_folded", F.lower("did"))
    return join_dimension(
        with_join_key, ids, ["_folded"], how, identity=["did"]
    ).select(devices.columns)


def _build_bound_predicate(
    spec: TableSpec,
    columns: Sequence[str],
    bound: Bound,
    compare: Callable[..., Column],
) -> Column:
    condition = lit(bound.inclusive)
    for name, value in reversed(list(zip(columns, bound.values, strict=False))):
        literal = to_stored_literal(spec, name, value)
        condition = compare(col(name), literal) | ((col(name) == literal) & condition)
    return condition


def _is_hot_key() -> Column:
    return col("n_lines") > MAX_REPEATS_PER_ROW


def _split_request_counts(results: DataFrame) -> DataFrame:
    offset = explode(sequence(lit(0), col("n_lines") - 1, lit(MAX_REPEATS_PER_ROW)))
    chunk_size = least(col("n_lines") - col("_done"), lit(MAX_REPEATS_PER_ROW))
    return results.withColumn("_done", offset).withColumn("n_lines", chunk_size)


def _repartition_results(results: DataFrame, num_partitions: int) -> DataFrame:
    return (
        _split_request_counts(results)
        .repartition(num_partitions, "list_name", "did", "_done")
        .drop("_done")
    )


def _explode_requests(chunks: DataFrame) -> DataFrame:
    exploded = chunks.withColumn(
        "_copy", explode(array_repeat(lit(True), col("n_lines").cast("int")))
    )
    return exploded.select(
        "list_name", "did", "found", "tag", tag_count("tag").alias("n_tags")
    )
