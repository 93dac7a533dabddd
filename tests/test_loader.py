import itertools
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from tagtable.jobs.intake import InvalidInputError
from tagtable.jobs.loader import load_feed
from tagtable.jobs.runs import (
    summarize_run_changes,
    run_loader,
    read_run_outcomes,
    run_pending,
)
from tagtable.operators.feeds import mode_from_flags_expr, mode_from_flags
from tagtable.operators.validation import REJECT_REASON
from tagtable.schema import DEVICE_TAGS, LEGACY_TAGS, SchemaError
from tagtable.store import KeyedTable
from tests.compare import collect_sorted_rows
from tests.helpers import (
    FEED_SCHEMA,
    get_folder_size_bytes,
    frame,
    write_rows,
    write_text,
)

RECORDS = [
    (1, "aa-01", "b,c", 1),
    (2, "AA-01", "d", 2),
    (3, "bb02", "c,b,b", 1),
    (4, "dd04", None, 2),
    (5, "ff06", "n,, m", 0),
    (6, "gg07", "", 0),
]
KEYS_AND_OS = [
    ("AA-01", 2),
    ("Cc03", 0),
    ("bb02", 1),
    ("dd04", 2),
    ("ff06", 0),
    ("gg07", 0),
]
OVERWRITTEN_TAGS = [["d"], ["x"], ["b", "c"], None, ["", " m", "n"], [""]]
EXPECTED_TAGS_BY_OPERATION = {
    "upsert": OVERWRITTEN_TAGS,
    "Overwrite": OVERWRITTEN_TAGS,
    "ADD": [["a", "b", "c", "d"], ["x"], ["b", "c"], ["k"], ["", " m", "n"], [""]],
    "remove": [["a"], ["x"], None, ["k"], None, None],
}

RUNS_SCHEMA = "run_id bigint, started_at timestamp, feed_path string, is_json boolean, api_type string, operation string"


@pytest.mark.parametrize("mode", EXPECTED_TAGS_BY_OPERATION)
def test_load_modes_produce_expected_rows_and_are_idempotent(
    device_table, tmp_path, mode
):
    feed_path = write_rows(
        tmp_path / "feed.parquet", FEED_SCHEMA, RECORDS + RECORDS[:2]
    )
    expected = [
        (did, tag, os)
        for (did, os), tag in zip(
            KEYS_AND_OS, EXPECTED_TAGS_BY_OPERATION[mode], strict=True
        )
    ]
    for as_patch in (True, False):
        report = load_feed(
            device_table, feed_path, mode=mode, order_by="seq", as_patch=as_patch
        )
        assert collect_sorted_rows(device_table.read()) == expected
    assert (report.records, report.rejected, len(report.preview), report.version) == (
        8,
        0,
        8,
        2,
    )
    assert report.seconds > 0


def test_invalid_records_are_quarantined_and_do_not_supersede_valid_ones(
    device_table, tmp_path
):
    invalid_records = [
        (2, "dd04", "x", None),
        (3, "dd04", "x", 2**32 + 1),
        (4, "", "x", 1),
        (5, None, "", 1),
    ]
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(1, "dd04", "new", 1), *invalid_records],
    )
    report = load_feed(device_table, feed_path, mode="overwrite", order_by="seq")
    assert collect_sorted_rows(device_table.read_key("dd04")) == [("dd04", ["new"], 1)]
    expected_reasons = [(2, "no_os"), (3, "os_range"), (4, "no_did"), (5, "no_did")]
    assert (
        collect_sorted_rows(
            device_table.read_rejected().select("position", REJECT_REASON)
        )
        == expected_reasons
    )
    assert report.rejected == 4


def test_strict_load_with_malformed_line_commits_nothing(device_table, tmp_path):
    # Synthetic records; the second line is deliberately truncated.
    feed_path = write_text(
        tmp_path / "feed.json", '{"did":"new1","tags":"a"}\n{"did":"new2","ta'
    )
    with pytest.raises(InvalidInputError, match="1 of 2"):
        load_feed(device_table, feed_path, "json", strict=True)
    assert device_table.version().number == 0


def test_mode_and_target_schema_are_validated_before_reading_feed(
    spark, device_table, tmp_path
):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(ValueError, match="unknown load mode"):
        load_feed(device_table, missing_path, mode="merge")
    with pytest.raises(SchemaError, match="set<text>"):
        load_feed(
            KeyedTable.create(spark, str(tmp_path / "legacy"), LEGACY_TAGS),
            missing_path,
            mode="append",
        )


def test_patch_size_is_proportional_to_feed(spark, tmp_path):
    existing_df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS did", "array('a') AS tag", "1 AS os"
    )
    existing_df.write.parquet(str(tmp_path / "stored"))
    table = KeyedTable.adopt(
        spark, str(tmp_path / "table"), DEVICE_TAGS, str(tmp_path / "stored")
    )
    load_feed(
        table,
        write_rows(tmp_path / "feed.parquet", FEED_SCHEMA, RECORDS),
        mode="append",
        as_patch=True,
    )
    assert table.read().count() == 50_005
    assert (
        get_folder_size_bytes(tmp_path / "table")
        < get_folder_size_bytes(tmp_path / "stored") / 100
    )


def test_mode_from_flags_expr_matches_python_implementation(spark):
    flags = list(
        itertools.product(
            (None, "DataFrame", "RDD", ""),
            (None, "ADD", "remove", "overwrite", "upsert"),
        )
    )
    mode_rows = (
        frame(spark, "api string, op string", flags)
        .select(mode_from_flags_expr("api", "op"))
        .collect()
    )
    assert [row[0] for row in mode_rows] == [mode_from_flags(*pair) for pair in flags]


def test_operation_is_ignored_without_api_type(device_table, tmp_path):
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(1, "bb02", "z", 1), (2, "bb02", "b", None)],
    )
    assert run_loader(device_table, feed_path, operation="remove").status == "loaded"
    assert collect_sorted_rows(device_table.read_key("bb02")) == [("bb02", ["b"], None)]


def test_run_pending_resumes_from_first_unfinished_run(spark, device_table, tmp_path):
    def make_run(run_id, day, path, operation):
        return (
            run_id,
            datetime(2024, 3, day, tzinfo=UTC),
            path,
            path.endswith("json"),
            "rdd",
            operation,
        )

    valid_path = write_rows(
        tmp_path / "good.parquet", FEED_SCHEMA, [(1, "dd04", "p,q", 1)]
    )
    invalid_path = write_rows(
        tmp_path / "bad.parquet",
        FEED_SCHEMA,
        [(1, "dd04", "never", 1), (2, "dd04", "x", None)],
    )
    late_path = str(tmp_path / "late.json")
    schedule = [
        make_run(9, 1, valid_path, "add"),
        make_run(2, 2, invalid_path, "add"),
        make_run(3, 2, late_path, "remove"),
        make_run(4, 3, valid_path, "merge"),
    ]
    runs_df = frame(spark, RUNS_SCHEMA, schedule)

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_pending(device_table, runs_df)
    assert collect_sorted_rows(read_run_outcomes(device_table).select("run_id")) == [
        (2,),
        (9,),
    ]

    write_text(
        Path(late_path),
        '{"did":"dd04","tags":"q","os":2}\n\n{"did":"dd04","tags":"k","os":0}\n',
    )
    assert [run_pending(device_table, runs_df), run_pending(device_table, runs_df)] == [
        2,
        0,
    ]
    assert collect_sorted_rows(device_table.read_key("dd04")) == [("dd04", ["p"], 0)]
    assert collect_sorted_rows(
        read_run_outcomes(device_table).select(
            "version", "run_id", "status", "n_records"
        )
    ) == [
        (1, 9, "loaded", 1),
        (2, 2, "invalid_records", 2),
        (3, 3, "loaded", 2),
        (4, 4, "invalid_flags", 1),
    ]


def test_runs_report_preview_duration_and_change_summary(device_table, tmp_path):
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(1, "aa-01", "b,z", 1), (2, "new1", "n", 2)],
    )
    outcome = run_loader(
        device_table, feed_path, api_type="rdd", operation="merge", run_id=1
    )
    assert (
        list(map(tuple, outcome.preview))
        == [("AA-01", ["b", "z"], 1), ("new1", ["n"], 2)]
        and outcome.seconds > 0
    )
    assert collect_sorted_rows(
        summarize_run_changes(device_table).select("run_id", "n_gained")
    ) == [(1, 0)]

    for run_id, operation in enumerate(["overwrite", "add", "remove"], 2):
        run_loader(
            device_table, feed_path, api_type="rdd", operation=operation, run_id=run_id
        )
    summary_df = (
        summarize_run_changes(device_table)
        .where("seconds >= 0")
        .select("run_id", "n_created", "n_gained", "n_lost")
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 0, 0, 0),
        (2, 1, 2, 1),
        (3, 0, 0, 0),
        (4, 0, 0, 3),
    ]
    device_table.truncate()
    with pytest.raises(ValueError, match="version 5"):
        summarize_run_changes(device_table)
