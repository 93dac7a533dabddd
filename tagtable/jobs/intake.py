"""The first step of every write: count the records, and quarantine the invalid ones or reject the whole batch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tagtable.operators.validation import REJECT_REASON, rejected
from tagtable.store import Commit, KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestStats:
    """A job's input record count (including duplicates), rejected record count and quarantine folder."""

    records: int
    rejected: int
    rejected_folder: str | None

    def commit(self, action: str, **details: object) -> Commit:
        counts = {"records": self.records, "rejected": self.rejected}
        return Commit(action, {**counts, **details}, self.rejected_folder)


class InvalidInputError(ValueError):
    """Raised when a strict write finds invalid records. No records are written to the table."""

    def __init__(self, stats: IngestStats, table: KeyedTable) -> None:
        super().__init__(
            f"{stats.rejected} of {stats.records} records are invalid; see {table.path}/{stats.rejected_folder}"
        )
        self.intake = stats


def quarantine_rejects(
    table: KeyedTable, validated: DataFrame, strict: bool = False
) -> IngestStats:
    """Count validated records and quarantine the rejected ones alongside the table, in one pass without a shuffle.

    With ``strict``, any rejected record raises ``InvalidInputError``. Strict input is expected to be clean, so a
    count-only pass runs first, reading just the validated columns.
    """
    counts = [count("*").alias("records"), count(REJECT_REASON).alias("rejected")]
    if strict:
        n_records, n_rejected = validated.agg(*counts).collect()[0]
        if n_rejected:
            raise InvalidInputError(
                IngestStats(
                    n_records, n_rejected, table.set_aside(rejected(validated))
                ),
                table,
            )
        return IngestStats(n_records, 0, None)
    observation = Observation()
    folder = table.set_aside(rejected(validated.observe(observation, *counts)))
    stats = IngestStats(observation.get["records"], observation.get["rejected"], folder)
    if stats.rejected:
        log.info(
            "set %d of %d records aside in %s/%s",
            stats.rejected,
            stats.records,
            table.path,
            folder,
        )
    return stats
