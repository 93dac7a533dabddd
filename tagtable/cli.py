"""Load, read and maintain tables that give each device a set of tags."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tagtable.jobs.exports import export_as_feed
from tagtable.jobs.loader import load_feed, replay_mutations
from tagtable.jobs.lookups import find_holders, get_device, look_up_lists
from tagtable.jobs.maintenance import (
    expire_stale_tags,
    merge_case_variants,
    merge_tag_spellings,
    migrate_legacy_tags,
    purge_listed_devices,
    replace_audiences,
)
from tagtable.jobs.runs import (
    LOADED,
    summarize_run_changes,
    run_loader,
    read_run_outcomes,
    run_pending,
)
from tagtable.operators.feeds import MODES, UPSERT
from tagtable.operators.rows import diff_rows
from tagtable.plans.catalog import discover_queries
from tagtable.schema import DEVICE_TAGS
from tagtable.session import build_session
from tagtable.sources.dataset import SCHEMAS
from tagtable.sources.feeds import FILE_ORDER, FORMATS, PARQUET
from tagtable.sources.id_lists import read_id_lists, write_id_list
from tagtable.store import ConcurrentWriteError, KeyedTable
from tagtable.streaming.runner import read_parquet_stream
from tagtable.streaming.tags import start_tag_maintenance

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

POSITIONALS = {
    "table": "the table's folder",
    "feed": "a feed file, or a folder of them",
    "runs": "a Parquet table of run_id, started_at, feed_path, is_json, api_type and operation",
    "inbox": "the folder in which feed files arrive",
    "checkpoint": "the folder that keeps the stream's position",
    "lists": "a text file with one id per line, or a folder of them",
    "legacy": "Parquet rows of did, tag (comma-separated text) and os",
    "did": "the key, exactly as it is stored",
    "tag": "the tag, exactly as it is stored",
    "data_dir": "a dataset folder with one <table>.parquet per table",
    "output": "a folder that does not exist yet",
}


def create(spark: SparkSession, args: Arguments) -> None:
    """create a device table, empty or on top of existing Parquet files"""
    if args.source:
        KeyedTable.adopt(spark, args.table, DEVICE_TAGS, args.source)
    else:
        KeyedTable.create(spark, args.table, DEVICE_TAGS)


def load(spark: SparkSession, args: Arguments) -> None:
    """load a feed in one mode"""
    table = KeyedTable.open(spark, args.table)
    report = load_feed(
        table,
        args.feed,
        args.format,
        args.mode,
        order_by=args.order_by,
        strict=args.strict,
        as_patch=args.patch,
    )
    print(
        f"version {report.version}: {report.records} records, {report.rejected} rejected, {report.seconds:.1f} s"
    )


def run(spark: SparkSession, args: Arguments) -> int:
    """load a feed by its run flags, all or nothing"""
    table = KeyedTable.open(spark, args.table)
    outcome = run_loader(
        table, args.feed, args.format, args.api_type, args.operation, run_id=args.run_id
    )
    counts = f"{outcome.records} records, {outcome.rejected} rejected"
    print(
        f"version {outcome.version}: {outcome.status}, {counts}, {outcome.seconds:.1f} s"
    )
    return 0 if outcome.status == LOADED else 1


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """load every recorded run that has no outcome yet"""
    table = KeyedTable.open(spark, args.table)
    run_pending(table, spark.read.parquet(args.runs), parquet_order=args.order_by)
    _print_rows(read_run_outcomes(table).orderBy("version"))


def audit(spark: SparkSession, args: Arguments) -> None:
    """print the devices that each run created and the tags that it gave and took"""
    _print_rows(
        summarize_run_changes(KeyedTable.open(spark, args.table), args.since).orderBy(
            "version"
        )
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """apply a Parquet feed whose records name their own operation"""
    version = replay_mutations(
        KeyedTable.open(spark, args.table), spark.read.parquet(args.feed), args.order_by
    )
    print(f"version {version.number}: {version.commit.details}")


def follow(spark: SparkSession, args: Arguments) -> None:
    """apply the mixed Parquet feeds that arrive in a folder"""
    feed = read_parquet_stream(spark, args.inbox, SCHEMAS["tag_feed"])
    interval = None if args.every is None else timedelta(seconds=args.every)
    start_tag_maintenance(
        feed, KeyedTable.open(spark, args.table), args.checkpoint, every=interval
    ).awaitTermination()


def lookup(spark: SparkSession, args: Arguments) -> None:
    """answer the ids of a list file or a folder of them"""
    report = look_up_lists(KeyedTable.open(spark, args.table), args.lists, args.output)
    _print_rows(report.lines_per_list.orderBy("list_name"))
    print(f"answered in {report.seconds:.1f} s")


def get(spark: SparkSession, args: Arguments) -> None:
    """print the tags stored under one key"""
    _print_rows(get_device(KeyedTable.open(spark, args.table), args.did))


def index(spark: SparkSession, args: Arguments) -> None:
    """index the table by tag, now and with every later version"""
    print(f"version {KeyedTable.open(spark, args.table).create_index('tag').number}")


def holders(spark: SparkSession, args: Arguments) -> None:
    """write the holders of a tag as an id list, from the index"""
    print(
        f"listed {write_id_list(find_holders(KeyedTable.open(spark, args.table), args.tag), args.output)} devices"
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """write the table as JSON feed files"""
    export_as_feed(KeyedTable.open(spark, args.table).read(), args.output)


def purge(spark: SparkSession, args: Arguments) -> None:
    """delete the devices on an opt-out list"""
    n_deleted = purge_listed_devices(
        KeyedTable.open(spark, args.table), read_id_lists(spark, args.lists)
    )
    print(f"deleted {n_deleted} devices")


def expire(spark: SparkSession, args: Arguments) -> None:
    """drop the tags that a mixed Parquet feed has not confirmed since a cut-off"""
    result = expire_stale_tags(
        KeyedTable.open(spark, args.table), spark.read.parquet(args.feed), args.cutoff
    )
    _print_rows(
        result.selectExpr("count(*) AS n_devices", "sum(n_expired) AS n_expired")
    )


def merge_case(spark: SparkSession, args: Arguments) -> None:
    """merge the ids that differ only in case, so that lookups reach them"""
    result = merge_case_variants(KeyedTable.open(spark, args.table))
    _print_rows(result.selectExpr("sum(n_merged) AS n_before", "count(*) AS n_after"))


def merge_spellings(spark: SparkSession, args: Arguments) -> None:
    """merge the tags that differ only in case or surrounding blanks"""
    result = merge_tag_spellings(KeyedTable.open(spark, args.table))
    _print_rows(
        result.selectExpr(
            "count_if(n_changed > 0) AS n_devices", "sum(n_changed) AS n_changed"
        )
    )


def set_audiences(spark: SparkSession, args: Arguments) -> None:
    """make id lists the whole audiences of their tags"""
    report = replace_audiences(
        KeyedTable.open(spark, args.table), args.lists, dict(args.audience)
    )
    _print_rows(report.lines_per_list.orderBy("list_name"))
    _print_rows(
        report.rows.selectExpr("sum(n_gained) AS n_gained", "sum(n_lost) AS n_lost")
    )


def migrate(spark: SparkSession, args: Arguments) -> None:
    """merge in an older table whose tags are one text value"""
    print(
        f"version {migrate_legacy_tags(KeyedTable.open(spark, args.table), spark.read.parquet(args.legacy)).number}"
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """fold pending patches into the stored rows"""
    print(f"version {KeyedTable.open(spark, args.table).compact().number}")


def truncate(spark: SparkSession, args: Arguments) -> None:
    """empty the table; earlier versions stay readable"""
    print(f"version {KeyedTable.open(spark, args.table).truncate().number}")


def history(spark: SparkSession, args: Arguments) -> None:
    """print the table's versions"""
    _print_rows(KeyedTable.open(spark, args.table).history().orderBy("version"))


def diff(spark: SparkSession, args: Arguments) -> None:
    """write the keys whose rows have changed since a version"""
    table = KeyedTable.open(spark, args.table)
    diff_rows(table.read(args.since), table.read(), table.spec.key).write.parquet(
        args.output
    )


def restore(spark: SparkSession, args: Arguments) -> None:
    """undo the writes after a version"""
    print(f"version {KeyedTable.open(spark, args.table).restore(args.version).number}")


def obsolete(spark: SparkSession, args: Arguments) -> None:
    """print the folders that only old versions use; nothing is deleted"""
    _print_rows(
        KeyedTable.open(spark, args.table)
        .obsolete_folders(args.keep_from)
        .orderBy("path")
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """write the result of a ready-made query over a dataset folder as Parquet"""
    args.query(spark, args.data_dir).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtable", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        return _add_positionals(sub, *positionals)

    add(create, "table").add_argument(
        "--source", help="Parquet files with unique ids to start from; not copied"
    )

    sub = add(load, "table", "feed")
    sub.add_argument(
        "--format",
        type=str.lower,
        choices=FORMATS,
        default=PARQUET,
        help="default: %(default)s",
    )
    sub.add_argument(
        "--mode",
        type=str.lower,
        choices=MODES,
        default=UPSERT,
        help="default: %(default)s",
    )
    sub.add_argument(
        "--order-by", help=f"the column that orders a device's records, or {FILE_ORDER}"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on any bad record instead of setting it aside",
    )
    sub.add_argument(
        "--patch", action="store_true", help="write only the changes; for small feeds"
    )

    sub = add(run, "table", "feed")
    sub.add_argument(
        "--format",
        type=str.lower,
        choices=FORMATS,
        default=PARQUET,
        help="default: %(default)s",
    )
    sub.add_argument(
        "--api-type",
        help="dataframe (the default) upserts rows; rdd lets --operation decide",
    )
    sub.add_argument("--operation", help="append, add, remove or overwrite")
    sub.add_argument(
        "--run-id",
        type=int,
        help="recorded with the outcome, so that catch-up skips this run",
    )

    sub = add(catch_up, "table", "runs")
    sub.add_argument(
        "--order-by", default=FILE_ORDER, help="the column that orders Parquet records"
    )
    add(audit, "table").add_argument(
        "--since", type=int, default=0, help="the version before the first run"
    )
    sub = add(replay, "table", "feed")
    sub.add_argument(
        "--order-by", nargs="+", default=["seq"], help="the columns that order the log"
    )
    sub = add(follow, "table", "inbox", "checkpoint")
    sub.add_argument("--every", type=float, help="keep running; seconds between looks")

    add(lookup, "table", "lists", "output")
    add(get, "table", "did")
    add(index, "table")
    add(holders, "table", "tag", "output")
    add(export, "table", "output")

    add(purge, "table", "lists")
    add(expire, "table", "feed").add_argument(
        "cutoff", type=_instant, help="an ISO date or time; UTC without a zone"
    )
    sub = add(set_audiences, "table", "lists")
    sub.add_argument(
        "--audience",
        nargs=2,
        metavar=("LIST", "TAG"),
        action="append",
        required=True,
        help="repeatable",
    )
    add(merge_case, "table")
    add(merge_spellings, "table")
    add(migrate, "table", "legacy")
    add(compact, "table")
    add(truncate, "table")

    add(history, "table")
    add(diff, "table", "output").add_argument(
        "--since", type=int, required=True, help="the version to compare with"
    )
    add(restore, "table").add_argument(
        "version", type=int, help="the version to go back to"
    )
    add(obsolete, "table").add_argument(
        "--keep-from", type=int, help="the oldest version to keep; default: the latest"
    )

    query_parsers = add(query).add_subparsers(required=True, metavar="name")
    for name, query_fn in discover_queries().items():
        sub = query_parsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        _add_positionals(sub, "data_dir", "output").set_defaults(query=query_fn)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tagtable").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(master=args.master), args) or 0
    except (
        AnalysisException,
        ConcurrentWriteError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"tagtable: {error}", file=sys.stderr)
        return 1


def _add_positionals(
    parser: argparse.ArgumentParser, *names: str
) -> argparse.ArgumentParser:
    for name in names:
        parser.add_argument(name, help=POSITIONALS[name])
    return parser


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _print_rows(report: DataFrame) -> None:
    for row in report.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(row[0])
