import json
from datetime import UTC, datetime

import pytest

from tagtable.cli import main
from tagtable.sources.dataset import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.helpers import (
    DEVICES_SCHEMA,
    FEED_SCHEMA,
    MIXED_FEED_SCHEMA,
    write_rows,
    write_text,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command on the test table, checks its exit status and returns stdout."""

    def run_command(name, *args, status=0):
        assert main([name, str(tmp_path / "table"), *map(str, args)], spark) == status
        return capsys.readouterr().out

    return run_command


def test_table_lifecycle_commands(command, tmp_path):
    feed_path = write_rows(
        tmp_path / "feed.parquet",
        FEED_SCHEMA,
        [(1, "aa-01", "b,a", 1), (2, "gone", "x", 1), (3, None, "x", 1)],
    )
    command("load", feed_path, status=1)
    command("create")
    command("load", feed_path, "--strict", status=1)
    assert "3 records, 1 rejected" in command(
        "load", feed_path, "--mode", "ADD", "--patch"
    )
    assert "invalid_flags" in command("run", feed_path, "--api-type", "rdd", status=1)
    command(
        "replay",
        write_rows(
            tmp_path / "log.parquet",
            MIXED_FEED_SCHEMA,
            [(1, "remove", "aa-01", "b", 2)],
        ),
    )
    assert json.loads(command("get", "AA-01")) == {
        "did": "AA-01",
        "tag": ["a"],
        "n_tags": 1,
    }

    ids_path = write_text(tmp_path / "ids.txt", "GONE\nab\n")
    assert '{"list_name":"ids.txt","n_requests":1}' in command(
        "lookup", ids_path, str(tmp_path / "answers")
    )
    assert "deleted 1" in command("purge", ids_path)
    command("compact")
    command("export", str(tmp_path / "backup"))
    actions = [json.loads(line)["action"] for line in command("history").splitlines()]
    assert actions == ["create", "load", "run", "replay", "purge", "compact"]


def test_maintenance_can_be_inspected_and_rolled_back(spark, command, tmp_path):
    initial_rows = [("Ab01", ["old"], 1), ("ab01", ["kept"], None)]
    command(
        "create",
        "--source",
        write_rows(tmp_path / "stored.parquet", DEVICES_SCHEMA, initial_rows),
    )
    assert json.loads(command("merge-case")) == {"n_before": 2, "n_after": 1}
    command(
        "migrate",
        write_rows(
            tmp_path / "legacy.parquet",
            SCHEMAS["legacy_tags"],
            [("cd02", "kept,old", 0)],
        ),
    )

    record = (1, 1, "append", "ab01", "kept", 1, datetime(2024, 3, 10, tzinfo=UTC))
    feed_path = write_rows(
        tmp_path / "inbox" / "1.parquet", SCHEMAS["tag_feed"], [record]
    )
    assert json.loads(command("expire", feed_path, "2024-03-10")) == {
        "n_devices": 2,
        "n_expired": 3,
    }
    command("holders", "kept", tmp_path / "holders", status=1)
    command("index")
    assert "listed 1 " in command("holders", "kept", tmp_path / "holders")

    assert command("truncate") == "version 5\n"
    command("follow", tmp_path / "inbox", tmp_path / "checkpoint")
    command("diff", tmp_path / "diff", "--since", 4)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "diff"))) == [
        ("cd02", "delete", ["os"])
    ]
    command("restore", 0)
    assert json.loads(command("get", "Ab01"))["tag"] == ["old"]
    assert command("obsolete") and not command("obsolete", "--keep-from", 0)


def test_audit_merge_spellings_and_set_audiences_commands(command, tmp_path):
    command("create")
    command(
        "run",
        write_rows(
            tmp_path / "feed.parquet",
            FEED_SCHEMA,
            [(1, "dev1", "a, a", 1), (2, "dev2", "b", 1)],
        ),
    )
    assert json.loads(command("audit"))["n_gained"] == 3
    assert json.loads(command("merge-spellings")) == {"n_devices": 1, "n_changed": 1}
    ids_path = write_text(tmp_path / "ids.txt", "dev1")
    assert '{"n_gained":1,"n_lost":1}' in command(
        "set-audiences", ids_path, "--audience", "ids.txt", "b"
    )


def test_runs_predefined_query_by_name(spark, small_dir, tmp_path):
    assert main(["query", "record_count", small_dir, str(tmp_path / "out")], spark) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert main(["query", "record_count", small_dir, str(tmp_path / "out")], spark) == 1


def test_rejects_unknown_mode_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["load", "table", "feed", "--mode", "merge"])
