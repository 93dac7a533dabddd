import itertools

import pytest
from tagtable.jobs.writes import delete_by_key, insert_rows
from tagtable.operators import lookup
from tagtable.operators.lookup import Bound, KeyRange
from tagtable.plans.keyed_tables import filter_non_key
from tagtable.schema import SchemaError, TableSpec
from tagtable.store import KeyedTable
from tests.compare import collect_sorted_rows
from tests.helpers import frame, get_physical_plan

LINES = "aa-01\nBB02\nbb02\nCc03\ndd04 \ndd04,1\nabc\n\n"


@pytest.mark.parametrize("size", ["spark", "at_scale"])
def test_bulk_lookup_preserves_duplicate_requests_at_chunk_boundaries(
    spark, device_table, request, size
):
    request.getfixturevalue(size)
    counts = {
        "bb02": lookup.MAX_REPEATS_PER_ROW,
        "dd04": 2 * lookup.MAX_REPEATS_PER_ROW + 1,
        "none": 1,
    }
    requests_df = frame(
        spark,
        "list_name string, did string",
        [("l", did) for did in counts for _ in range(counts[did])],
    )
    assert (
        dict(
            collect_sorted_rows(
                lookup.bulk_lookup(device_table.read(), requests_df)
                .groupBy("did")
                .count()
            )
        )
        == counts
    )


def test_non_key_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(student_city,Velmorra)" in get_physical_plan(
        filter_non_key(spark, small_dir)
    )


def test_range_reads_and_key_prefix_deletes(spark, tmp_path):
    keys = list(itertools.product(range(3), repeat=3))
    table = KeyedTable.create(
        spark,
        str(tmp_path / "table"),
        TableSpec(dict.fromkeys("pab", "int"), key="pab"),
    )
    insert_rows(table, frame(spark, "p int, a int, b int", keys))
    cases = [
        (KeyRange(), lambda p, a, b: True),
        (KeyRange(0, lower=Bound([1, 1])), lambda p, a, b: p == 0 and (a, b) >= (1, 1)),
        (
            KeyRange(lower=Bound([0], False), upper=Bound([2, 1], False)),
            lambda p, a, b: a > 0 and (a, b) < (2, 1),
        ),
        (KeyRange(prefix=[1], upper=Bound([1])), lambda p, a, b: a == 1 and b <= 1),
        (KeyRange(1, lower=Bound([2]), upper=Bound([1])), lambda p, a, b: False),
    ]
    for key_range, predicate in cases:
        assert collect_sorted_rows(table.read_range(key_range)) == [
            key for key in keys if predicate(*key)
        ]
    with pytest.raises(SchemaError):
        table.read_range(KeyRange(prefix=[1], lower=Bound([1, 1])))
    delete_by_key(table, frame(spark, "p int, a int", [(0, 1), (0, 1), (7, 7)]))
    assert collect_sorted_rows(table.read()) == [
        key for key in keys if key[:2] != (0, 1)
    ]
