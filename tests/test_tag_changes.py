"""Check that aggregating a change log matches applying its records sequentially to plain Python sets."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from tagtable.operators.history import compute_membership_intervals
from tagtable.operators.tag_changes import (
    apply_tag_changes,
    compute_net_changes,
    squash_changes,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import DEVICES_SCHEMA, frame

CHANGE_LOG_SCHEMA = "position bigint, did string, op string, tag array<string>, os int"

ids = st.sampled_from("pqrstuvw")
tags = st.sampled_from(["", " a", "a", "b", "é"])
tables = st.dictionaries(
    ids, st.tuples(st.frozensets(tags), st.none() | st.integers(0, 2))
)
operations = st.sampled_from(["append", "remove", "overwrite"])
records = st.tuples(ids, operations, st.none() | st.lists(tags), st.integers(0, 2))
logs = st.lists(records, min_size=30, max_size=60)

few_large_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def after(current_tags, op, tag):
    op_tags = frozenset(tag or [])
    return {
        "append": current_tags | op_tags,
        "remove": current_tags - op_tags,
        "overwrite": op_tags,
    }[op]


def to_sorted_rows(table):
    return sort_rows(
        (did, sorted(tag_set) or None, os) for did, (tag_set, os) in table.items()
    )


def make_change_log_df(spark, log):
    indexed_rows = [(position, *record) for position, record in enumerate(log)]
    return frame(spark, CHANGE_LOG_SCHEMA, indexed_rows[::-1] + indexed_rows[::3])


@few_large_examples
@given(table=tables, log=logs)
def test_net_changes_and_squashed_batches_match_sequential_replay(spark, table, log):
    devices = frame(spark, DEVICES_SCHEMA, to_sorted_rows(table))
    expected = dict(table)
    for did, op, tag, os in log:
        expected[did] = (after(expected.get(did, (frozenset(),))[0], op, tag), os)

    mutations = make_change_log_df(spark, log)
    assert collect_sorted_rows(
        apply_tag_changes(devices, compute_net_changes(mutations))
    ) == to_sorted_rows(expected)
    batch_changes = compute_net_changes(
        mutations.withColumn("part", floor(col("position") / 7)), ["did", "part"]
    )
    squashed = squash_changes(batch_changes.withColumnRenamed("part", "position"))
    assert collect_sorted_rows(apply_tag_changes(devices, squashed)) == to_sorted_rows(
        expected
    )


@few_large_examples
@given(log=logs)
def test_membership_intervals_start_and_end_at_tag_changes(spark, log):
    open_by_device, expected = {}, []
    for position, (did, op, tag, _) in enumerate(log):
        open_intervals = open_by_device.setdefault(did, {})
        current_tags = after(frozenset(open_intervals), op, tag)
        expected += [
            (did, removed, open_intervals.pop(removed), position)
            for removed in set(open_intervals) - current_tags
        ]
        open_intervals.update(
            dict.fromkeys(current_tags - set(open_intervals), position)
        )
    expected += [
        (did, tag, start, None)
        for did, intervals in open_by_device.items()
        for tag, start in intervals.items()
    ]
    assert collect_sorted_rows(
        compute_membership_intervals(make_change_log_df(spark, log))
    ) == sort_rows(expected)
