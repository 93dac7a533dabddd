from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, input_file_name, raise_error, when

from tagtable import sizing
from tagtable.jobs.loader import load_records
from tagtable.jobs.writes import insert_rows
from tagtable.operators.rows import diff_rows, upsert_rows
from tagtable.schema import DEVICE_TAGS, PLAYLISTS, SchemaError, TableSpec
from tagtable.session import session_settings
from tagtable.store import Commit, ConcurrentWriteError, KeyedTable, layout
from tagtable.store import table as table_module
from tests.compare import collect_sorted_rows
from tests.helpers import DEVICES_SCHEMA, FEED_SCHEMA, frame, get_physical_plan


def append(table, did, tags, **options):
    load_records(
        table, frame(table.spark, FEED_SCHEMA, [(1, did, tags, 2)]), "append", **options
    )


@pytest.fixture
def bucketed_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "bucket_count", lambda *_: 5)
    table = KeyedTable.create(spark, str(tmp_path / "it's a table"), DEVICE_TAGS)
    insert_rows(
        table,
        frame(
            spark,
            DEVICES_SCHEMA,
            [(f"d{i}", ["all", f"t{i % 7}"], 0) for i in range(100)],
        ),
    )
    return table


@pytest.mark.parametrize(
    ("columns", "key"),
    [
        ({"a": "int"}, []),
        ({"a": "int"}, ["b"]),
        ({"a": "int"}, ["a", "a"]),
        ({"A b": "int"}, ["A b"]),
    ],
)
def test_invalid_table_spec_is_rejected(columns, key):
    with pytest.raises(SchemaError):
        TableSpec(columns, key)


def test_create_preserves_existing_table_and_open_fails_if_missing(
    spark, device_table, tmp_path
):
    assert KeyedTable.create(spark, device_table.path, DEVICE_TAGS).read().count() == 4
    with pytest.raises(SchemaError):
        KeyedTable.create(spark, device_table.path, PLAYLISTS)
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, str(tmp_path / "absent"))


def test_snapshot_is_isolated_from_later_writes(spark, device_table):
    snapshot_df = device_table.read()
    original_rows = collect_sorted_rows(device_table.read())
    append(device_table, "dd04", "new")
    device_table.truncate()
    assert collect_sorted_rows(snapshot_df) == original_rows
    assert [device_table.read(version).count() for version in (0, 1, 2)] == [4, 4, 0]
    assert device_table.read().dtypes == snapshot_df.dtypes
    history_df = KeyedTable.open(spark, device_table.path).history()
    assert collect_sorted_rows(history_df.select("version", "action")) == [
        (0, "adopt"),
        (1, "load"),
        (2, "truncate"),
    ]


def test_failed_write_leaves_table_unchanged(device_table):
    def fail_on_one_row(df):
        return df.withColumn(
            "os", when(col("did") == "dd04", raise_error("lost")).otherwise(7)
        )

    original_rows = collect_sorted_rows(device_table.read())
    with pytest.raises(Exception, match="lost"):
        device_table.rewrite(fail_on_one_row, Commit("test"))
    assert collect_sorted_rows(device_table.read()) == original_rows


def test_concurrent_write_conflict_fails_later_commit(spark, device_table):
    def truncate_concurrently(df):
        KeyedTable.open(spark, device_table.path).truncate()
        return df

    with pytest.raises(ConcurrentWriteError):
        device_table.rewrite(truncate_concurrently, Commit("test"))
    assert device_table.read().count() == 0


def test_open_resolves_latest_version(spark, device_table):
    for expected_version in range(1, 20):
        device_table.record(Commit("note"))
        assert (
            KeyedTable.open(spark, device_table.path).version().number
            == expected_version
        )


def test_dropped_column_is_null_when_added_again(spark, device_table):
    device_table.add_column("note", "text")
    insert_rows(
        device_table, frame(spark, "did string, note string", [("dd04", "kept")])
    )
    append(device_table, "dd04", "new", as_patch=True)
    assert collect_sorted_rows(device_table.read_key("dd04")) == [
        ("dd04", ["k", "new"], 2, "kept")
    ]
    device_table.drop_column("note")
    assert device_table.read().columns == ["did", "tag", "os"]
    device_table.add_column("note", "int")
    assert collect_sorted_rows(device_table.read_key("dd04")) == [
        ("dd04", ["k", "new"], 2, None)
    ]


def test_invalid_schema_and_index_operations_are_rejected(device_table):
    for operation in (
        partial(device_table.add_column, "os", "int"),
        partial(device_table.add_column, "note", "no such type"),
        partial(device_table.drop_column, "did"),
        partial(device_table.drop_column, "absent"),
        partial(device_table.create_index, "did"),
        partial(device_table.read_index, "os"),
    ):
        with pytest.raises(SchemaError):
            operation()
    assert device_table.version().number == 0


def test_patches_are_compacted_when_limit_is_exceeded(device_table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    patch_counts = []
    for tag in "xyz":
        append(device_table, "dd04", tag, as_patch=True)
        patch_counts.append(len(device_table.version().patches))
    assert patch_counts == [1, 2, 0]
    assert collect_sorted_rows(device_table.read_key("dd04")) == [
        ("dd04", ["k", "x", "y", "z"], 2)
    ]


def test_restore_recovers_columns_rows_and_patches(device_table):
    append(device_table, "dd04", "wanted", as_patch=True)
    expected_df = device_table.read()
    append(device_table, "new1", "mistake")
    device_table.drop_column("os")
    changed_rows = collect_sorted_rows(
        diff_rows(expected_df, device_table.read(), ["did"])
    )
    assert changed_rows[-2:] == [
        ("dd04", "update", ["os"]),
        ("new1", "insert", ["tag"]),
    ]
    assert device_table.restore(1).number == 4
    assert collect_sorted_rows(device_table.read()) == collect_sorted_rows(expected_df)


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(device_table):
    append(device_table, "dd04", "x", as_patch=True)
    patched = device_table.version()
    compacted = device_table.compact()
    indexed = device_table.create_index("tag")
    device_table.restore(compacted.number)

    def get_obsolete_folders(keep_from=None):
        rows = device_table.obsolete_folders(keep_from).collect()
        return {row.path.removeprefix(f"{device_table.path}/") for row in rows}

    assert get_obsolete_folders(patched.number) == set()
    assert get_obsolete_folders(compacted.number) == {
        *patched.patches,
        patched.commit.rejected,
    }
    assert get_obsolete_folders() == {
        *patched.patches,
        patched.commit.rejected,
        indexed.indexes["tag"].folder,
    }


def test_merge_on_read_does_not_shuffle_base_table(spark, bucketed_table, at_scale):
    for tag in "xy":
        append(bucketed_table, "d1", tag, as_patch=True)
    plan = get_physical_plan(bucketed_table.read())
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan[: plan.index("Bucketed: true")]
    )
    assert collect_sorted_rows(bucketed_table.read_key("d1")) == [
        ("d1", ["all", "t1", "x", "y"], 2)
    ]
    assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(
        bucketed_table.read_key("d1")
    )
    keys_df = frame(spark, "did string", [("d1",), ("d2",), ("d2",), ("absent",)])
    assert collect_sorted_rows(bucketed_table.read_for(keys_df)) == [
        ("d1", ["all", "t1", "x", "y"], 2),
        ("d2", ["all", "t2"], 0),
    ]


def test_index_is_consistent_with_each_table_version(device_table):
    device_table.create_index("tag")
    append(device_table, "new1", "b", as_patch=True)
    assert collect_sorted_rows(device_table.read_index("tag", "b")) == [
        ("b", "AA-01"),
        ("b", "bb02"),
        ("b", "new1"),
    ]
    assert device_table.read_index("tag", "b", number=1).count() == 2
    device_table.truncate()
    assert device_table.read_index("tag").count() == 0
    assert not device_table.drop_index("tag").indexes


def test_patches_update_indexes_incrementally(device_table):
    for column in ("tag", "os"):
        indexed = device_table.create_index(column)
    feeds = [
        ("remove", "bb02", "b,c"),
        ("append", "bb02", "b,z"),
        ("append", "new1", "y,z"),
        ("remove", "new1", "y"),
    ]
    for mode, did, tags in feeds:
        load_records(
            device_table,
            frame(device_table.spark, FEED_SCHEMA, [(1, did, tags, 2)]),
            mode,
            as_patch=True,
        )

    patched = device_table.version()
    assert (patched.rows, patched.indexes["tag"].folder) == (
        indexed.rows,
        indexed.indexes["tag"].folder,
    )
    tag_device_pairs = collect_sorted_rows(
        device_table.read().select(explode("tag"), "did")
    )
    expected_entries = [(*pair, pair[0] == "z") for pair in tag_device_pairs]
    assert (
        collect_sorted_rows(device_table.read_index("tag", new_since=indexed.number))
        == expected_entries
    )
    assert collect_sorted_rows(device_table.read_index("os")) == collect_sorted_rows(
        device_table.read().select("os", "did")
    )
    assert not device_table.compact().indexes["tag"].amendments
    assert (
        collect_sorted_rows(device_table.read_index("tag", new_since=indexed.number))
        == expected_entries
    )
    obsolete_paths = {row.path for row in device_table.obsolete_folders().collect()}
    assert {
        f"{device_table.path}/{folder}" for folder in patched.indexes["tag"].amendments
    } < obsolete_paths


def test_index_lookup_uses_partition_pruning(bucketed_table, monkeypatch):
    monkeypatch.setattr(layout.sizing, "task_count", lambda *_, **__: 4)
    bucketed_table.create_index("tag")
    entries_df = bucketed_table.read_index("tag", "all")
    assert entries_df.count() == 100
    assert "PartitionFilters: [isnotnull(_slot" in get_physical_plan(entries_df)
    assert entries_df.select(input_file_name()).distinct().count() > 1


def test_key_lookup_scans_one_bucket(bucketed_table):
    result_df = bucketed_table.read_key("d8")
    assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [("d8", ["all", "t1"], 0)]


def test_bucket_pruning_falls_back_to_full_scan_above_key_limit(
    spark, bucketed_table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FILTER_KEYS", 1)
    with session_settings(spark, {sizing.SMALL_INPUT_BYTES: 500}):
        pruned_df = bucketed_table.read_for(
            frame(spark, "did string", [("d8",), ("d8",)])
        )
        assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(pruned_df)
        assert collect_sorted_rows(pruned_df) == [("d8", ["all", "t1"], 0)]
        assert (
            bucketed_table.read_for(
                frame(spark, "did string", [("d8",), ("d9",)])
            ).count()
            == 100
        )


def test_merge_shuffles_only_changes_and_writes_one_file_per_bucket(
    spark, bucketed_table
):
    plans = []

    def upsert_and_capture_plan(target_df, changes_df):
        merged_df = upsert_rows(target_df, changes_df, ["did"])
        plans.append(get_physical_plan(merged_df))
        return merged_df

    changes_df = frame(
        spark, DEVICES_SCHEMA, [(f"d{i}", None, 1) for i in range(90, 130)]
    )
    version = bucketed_table.merge(changes_df, upsert_and_capture_plan, Commit("test"))
    assert plans[0].count("Exchange") == plans[0].count("Sort [") == 1
    assert (
        len(
            list(
                Path(
                    bucketed_table.path.removeprefix("file:"), version.rows.folder
                ).glob("*.parquet")
            )
        )
        == 5
    )
    assert bucketed_table.read().count() == 130
    assert spark.catalog.listTables() == []
