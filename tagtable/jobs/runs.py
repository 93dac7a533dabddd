"""Atomic loader runs whose outcomes are recorded in the table history."""

import logging
import time
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, element_at, lit, try_element_at

from tagtable.analytics.changes import summarize_changes_by_step
from tagtable.functions.columns import coalesce_zero
from tagtable.jobs.intake import InvalidInputError, quarantine_rejects
from tagtable.jobs.loader import check_target, prepare_load, log_preview, validate_feed
from tagtable.operators.feeds import APPEND, POSITION, UPSERT, mode_from_flags
from tagtable.operators.validation import filter_valid_rows
from tagtable.sources.feeds import FILE_ORDER, JSON, PARQUET, read_feed
from tagtable.store import KeyedTable

log = logging.getLogger(__name__)

LOADED = "loaded"
INVALID_FLAGS = "invalid_flags"
INVALID_RECORDS = "invalid_records"

_ACTION = "run"


@dataclass(frozen=True)
class RunOutcome:
    """A run's status, record counts, committed version, processing time and preview of normalised records."""

    status: str
    records: int
    rejected: int
    version: int
    seconds: float
    preview: Sequence[Row]


def run_loader(
    table: KeyedTable,
    path: str,
    feed_format: str = PARQUET,
    api_type: str | None = None,
    operation: str | None = None,
    *,
    run_id: int | None = None,
    order_by: str | None = FILE_ORDER,
    wait_for_turn: Callable[[], object] | None = None,
) -> RunOutcome:
    """Atomically load one feed according to its run flags and record the outcome.

    If ``api_type`` is unset or ``dataframe``, rows are upserted regardless of ``operation``. Otherwise
    ``operation`` must be append, add, remove or overwrite. Invalid flags or any invalid record fail the run
    without modifying any rows. ``wait_for_turn`` is called after preparation, before the run becomes visible.
    """
    start_time = time.monotonic()
    mode = mode_from_flags(api_type, operation)
    check_target(table.spec, mode or UPSERT)
    validated_df = validate_feed(
        read_feed(table.spark, path, feed_format, order_by), mode or UPSERT
    )
    try:
        intake, status = quarantine_rejects(table, validated_df, strict=True), LOADED
    except InvalidInputError as error:
        intake, status = error.intake, INVALID_RECORDS
    if mode is None:
        status = INVALID_FLAGS
    preview = log_preview(validated_df, intake.records)
    publish = (
        prepare_load(table, filter_valid_rows(validated_df), mode, as_patch=True)
        if status == LOADED
        else table.record
    )
    prepare_seconds = time.monotonic() - start_time
    if wait_for_turn:
        wait_for_turn()
    resume_time = time.monotonic()
    details = {
        "run_id": run_id,
        "path": path,
        "mode": mode,
        "status": status,
        "seconds": int(prepare_seconds),
    }
    version = publish(intake.commit(_ACTION, **details))
    seconds = prepare_seconds + time.monotonic() - resume_time
    log.info(
        "run %s of %s: %s, %d records in %d s",
        run_id,
        path,
        status,
        intake.records,
        seconds,
    )
    return RunOutcome(
        status, intake.records, intake.rejected, version.number, seconds, preview
    )


def read_run_outcomes(table: KeyedTable) -> DataFrame:
    """Return each finished run's ``run_id``, ``status``, ``load_mode``, ``n_records``, ``n_rejected`` and ``version``.

    The ``seconds`` column is the run's processing time before publishing, truncated to whole seconds.
    """

    def get_detail(key: str) -> Column:
        return try_element_at("details", lit(key))

    return (
        table.history()
        .where(col("action") == _ACTION)
        .select(
            get_detail("run_id").cast("bigint").alias("run_id"),
            get_detail("status").alias("status"),
            get_detail("mode").alias("load_mode"),
            get_detail("records").cast("bigint").alias("n_records"),
            get_detail("rejected").cast("bigint").alias("n_rejected"),
            get_detail("seconds").cast("bigint").alias("seconds"),
            "version",
        )
    )


def summarize_run_changes(table: KeyedTable, since_version: int = 0) -> DataFrame:
    """Return run outcomes after ``since_version``, with counts of devices created and tags added and removed.

    Only that version and the runs' patches are read, so every later commit must be a run or a compaction.
    """
    commits = {
        number: table.version(number).commit
        for number in range(since_version + 1, table.version().number + 1)
    }
    if unsupported_versions := [
        number
        for number, commit in commits.items()
        if commit.action not in (_ACTION, "compact")
    ]:
        raise ValueError(
            f"version {unsupported_versions[-1]} was not made by a run; account for the runs since that one"
        )
    check_target(table.spec, APPEND)
    outcomes_df = read_run_outcomes(table).where(col("version") > since_version)
    count_cols = ("n_created", "n_gained", "n_lost")
    patches = {
        number: commit.patch for number, commit in commits.items() if commit.patch
    }
    if not patches:
        return outcomes_df.withColumns(
            {name: lit(0).cast("bigint") for name in count_cols}
        )
    changes_df = table.read_patches(list(patches.values()))
    version = element_at(lit(list(patches)), col(POSITION).cast("int")).cast("bigint")
    counts_df = summarize_changes_by_step(
        table.read(since_version), changes_df.withColumn("step", version)
    ).withColumnRenamed("step", "version")
    joined_df = outcomes_df.join(counts_df, "version", "left")
    return joined_df.select(
        *outcomes_df.columns, *(coalesce_zero(name).alias(name) for name in count_cols)
    )


def run_pending(
    table: KeyedTable,
    runs_df: DataFrame,
    *,
    parquet_order: str = FILE_ORDER,
    max_concurrent_runs: int = 8,
) -> int:
    """Call ``run_loader`` for every run without a recorded outcome and return the number of runs processed.

    ``runs_df`` has ``run_id``, ``started_at``, ``feed_path``, ``is_json``, ``api_type`` and ``operation``. Feeds are
    validated and reduced to net changes concurrently, as neither step depends on the table. Each run is committed
    together with its outcome, strictly ordered by ``started_at``, then ``run_id``. After an interruption, call this
    again to resume from the first unfinished run.
    """
    pending_df = runs_df.join(read_run_outcomes(table), "run_id", "left_anti").orderBy(
        "started_at", "run_id"
    )
    in_flight: deque[Future] = deque()
    n_submitted = 0
    with ThreadPoolExecutor(max_concurrent_runs) as pool:
        for run in pending_df.toLocalIterator():
            if len(in_flight) == max_concurrent_runs:
                in_flight.popleft().result()
            future = pool.submit(
                inheritable_thread_target(table.spark)(run_loader),
                table,
                run.feed_path,
                JSON if run.is_json else PARQUET,
                run.api_type,
                run.operation,
                run_id=run.run_id,
                order_by=FILE_ORDER if run.is_json else parquet_order,
                wait_for_turn=in_flight[-1].result if in_flight else None,
            )
            in_flight.append(future)
            n_submitted += 1
        for future in in_flight:
            future.result()
    return n_submitted
