from decimal import Decimal

import pytest

from tagtable.jobs import writes
from tagtable.jobs.intake import InvalidInputError
from tagtable.operators.validation import REJECT_REASON
from tagtable.schema import PLAYLISTS, SONGS, WORD_COUNTS, SchemaError, TableSpec
from tagtable.store import KeyedTable
from tests.compare import collect_sorted_rows
from tests.helpers import frame

PEOPLE_SPEC = TableSpec({"id": "bigint", "name": "text", "fees": "varint"}, key=["id"])
STATEMENTS_SCHEMA = (
    "at bigint, kind string, id bigint, cols array<string>, name string, fees string"
)

LIST_A, LIST_B = (f"{digit * 8}-0000-4000-8000-000000000000" for digit in "ab")


@pytest.fixture
def people(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "people"), PEOPLE_SPEC)
    writes.insert_rows(
        table,
        frame(spark, "id int, name string, fees int", [(1, "Ann", 50), (2, "Bo", 60)]),
    )
    return table


@pytest.fixture
def playlists(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "playlists"), PLAYLISTS)
    entries = [
        (LIST_A, "t1", "x", "p"),
        (LIST_A, "t1", "y", "p"),
        (LIST_A.upper(), "t2", "", ""),
        (LIST_B, "t1", "x", "p"),
    ]
    writes.insert_rows(
        table,
        frame(spark, "id string, title string, album string, artist string", entries),
    )
    return table


def test_only_inserted_rows_remain_after_all_cells_are_deleted_in_a_later_version(
    spark, people
):
    upserts = [
        (1, "insert", 4, ["fees"], None, "55"),
        (2, "update", 9, ["fees"], None, "1"),
    ]
    writes.run_statements(people, frame(spark, STATEMENTS_SCHEMA, upserts), "at")
    assert people.read().count() == 4
    cell_deletes = [
        (3, "delete_cells", key, ["fees"], None, None) for key in (2, 4, 9, 77)
    ]
    writes.run_statements(people, frame(spark, STATEMENTS_SCHEMA, cell_deletes), "at")
    assert collect_sorted_rows(people.read()) == [
        (1, "Ann", 50),
        (2, "Bo", None),
        (4, None, None),
    ]


def test_batch_conflict_resolution_prefers_deletes_then_the_greatest_value(
    spark, people
):
    batch = [
        (1, "update", 1, ["name", "fees"], "a", "9"),
        (2, "update", 1, ["name", "fees"], "Z", "10"),
        (3, "delete_row", 2, None, None, None),
        (4, "insert", 2, ["name"], "too late", None),
        (5, "update", 3, ["name"], None, None),
        (6, "insert", 3, ["name", "fees"], "cleared", "3"),
    ]
    writes.run_batch(people, frame(spark, STATEMENTS_SCHEMA, batch))
    assert collect_sorted_rows(people.read()) == [(1, "a", 10), (3, None, 3)]


def test_batch_is_rejected_if_any_statement_is_invalid(spark, people):
    statements = [
        (1, "update", 1, ["name"], "refused", None),
        (1, "update", 2, ["id"], None, None),
        (2, "update", 2, ["fees"], None, "9" * 39),
        (3, "update", 2, ["fees"], None, "1.5"),
        (4, "update", 2, ["name"], "applied", "not named, so not checked"),
    ]
    with pytest.raises(InvalidInputError):
        writes.run_batch(people, frame(spark, STATEMENTS_SCHEMA, statements))
    writes.run_batches(people, frame(spark, STATEMENTS_SCHEMA, statements), "at")
    assert collect_sorted_rows(people.read()) == [(1, "Ann", 50), (2, "applied", 60)]
    expected_reasons = [
        (1, "batch_refused"),
        (1, "changes_key"),
        (2, "bad_fees"),
        (3, "bad_fees"),
    ]
    assert (
        collect_sorted_rows(people.read_rejected().select("at", REJECT_REASON))
        == expected_reasons
    )


def test_varint_preserves_all_38_digits(spark, people):
    writes.insert_rows(
        people, frame(spark, "id bigint, fees string", [(1, "-" + "9" * 38)])
    )
    assert collect_sorted_rows(people.read_key(1)) == [
        (1, "Ann", Decimal("-" + "9" * 38))
    ]


def test_songs_are_stored_with_their_declared_types(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "songs"), SONGS)
    raw_rows = [
        (LIST_A.upper(), ["swing", "1931", "swing"], "0x00Ff"),
        (LIST_B, ["a", None], None),
        ("nope", None, None),
    ]
    writes.insert_rows(
        table, frame(spark, "id string, tags array<string>, data string", raw_rows)
    )
    assert collect_sorted_rows(table.read()) == [
        (LIST_A, None, None, None, ["1931", "swing"], b"\x00\xff")
    ]
    assert collect_sorted_rows(table.read_rejected().select(REJECT_REASON)) == [
        ("bad_id",),
        ("bad_tags",),
    ]


def test_save_by_position_upserts_rows_and_rejects_incompatible_input(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "words"), WORD_COUNTS)
    for count in (5, 7):
        writes.save_by_position(
            table, frame(spark, "cnt string, word bigint", [("tide", count)])
        )
    with pytest.raises(SchemaError, match="3 values"):
        writes.save_by_position(table, frame(spark, "a string, b int, c int", []))
    with pytest.raises(InvalidInputError):
        writes.save_by_position(
            table,
            frame(spark, "a string, b bigint", [("fits", 1), ("too many", 2**31)]),
        )
    assert collect_sorted_rows(table.read()) == [("tide", 7)]


def test_read_key_accepts_any_non_empty_prefix_of_a_compound_key(playlists):
    prefixes = [
        (LIST_A.upper(),),
        (LIST_A, "t1"),
        (LIST_A, "t1", "y", "p"),
        (LIST_A, "T1"),
    ]
    assert [playlists.read_key(*prefix).count() for prefix in prefixes] == [3, 2, 1, 0]
    with pytest.raises(SchemaError):
        playlists.read_key()


def test_delete_by_key_requires_a_key_prefix(spark, playlists):
    with pytest.raises(SchemaError):
        writes.delete_by_key(playlists, frame(spark, "id string, album string", []))
    writes.delete_by_key(
        playlists,
        frame(
            spark, "title string, id string", [("t1", LIST_A.upper()), (None, LIST_B)]
        ),
    )
    assert collect_sorted_rows(playlists.read().select("id", "title")) == [
        (LIST_A, "t2"),
        (LIST_B, "t1"),
    ]


def test_range_deletes_remove_existing_rows_but_not_later_inserts(spark, playlists):
    schema = "seq bigint, kind string, id string, title string, album string, artist string, song_id string"
    log = [
        (-5, "delete", LIST_A, None, None, None, None),
        (-4, "insert", LIST_A, "t1", "x", "p", LIST_B),
    ]
    writes.replay_writes(playlists, frame(spark, schema, log), "seq")
    assert collect_sorted_rows(playlists.read()) == [
        (LIST_A, "t1", "x", "p", LIST_B),
        (LIST_B, "t1", "x", "p", None),
    ]
