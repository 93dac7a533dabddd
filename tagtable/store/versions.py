"""Versioned manifests that list the Parquet folders making up a table.

Spark cannot overwrite a folder it is reading, and partial writes must never be visible. Writers therefore write
data to new folders first, then publish a single small manifest that references them. Nothing is modified in place.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    flatten,
    map_values,
    when,
)

from tagtable.schema import TableSpec
from tagtable.sources import files

_MANIFEST_SCHEMA = (
    "number bigint, published_at timestamp, "
    "commit struct<action: string, details: map<string, string>, rejected: string, patch: string>, "
    "rows struct<folder: string, buckets: int>, patches array<string>, "
    "indexes map<string, struct<folder: string, amendments: array<string>>>"
)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer publishes a version first. The failed write is not visible and is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """Metadata that a job records with the version it publishes.

    ``rejected`` is the folder of quarantined rows, and ``patch`` is the folder of staged changes. ``progress`` holds
    stream positions, which later versions inherit, so a position is committed atomically with its data.
    """

    action: str
    details: Mapping[str, object] = field(default_factory=dict)
    rejected: str | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    patch: str | None = None


@dataclass(frozen=True)
class RowFiles:
    """The Parquet folder that stores a version's rows.

    ``columns`` lists the columns to read from the files; columns added later read as null. ``buckets`` is None for
    adopted files, which are external to the table's folder and were not bucketed or normalised by this library.
    """

    folder: str
    columns: Sequence[str]
    buckets: int | None


@dataclass(frozen=True)
class IndexFiles:
    """An index's Parquet folder, its number of hash partitions, and its incremental updates."""

    folder: str
    slots: int
    amendments: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. ``patches`` lists the folders of pending changes, oldest first."""

    number: int
    spec: TableSpec
    commit: Commit
    published_at: str
    rows: RowFiles | None = None
    patches: Sequence[str] = ()
    indexes: Mapping[str, IndexFiles] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    patch_bytes: int = 0

    @property
    def buckets(self) -> int | None:
        """The bucket count of the stored rows, or None if they are absent or unbucketed."""
        return self.rows.buckets if self.rows else None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Version:
        fields = json.loads(text)
        fields.update(
            spec=TableSpec(**fields["spec"]),
            commit=Commit(**fields["commit"]),
            rows=fields["rows"] and RowFiles(**fields["rows"]),
            indexes={
                name: IndexFiles(**index) for name, index in fields["indexes"].items()
            },
        )
        return cls(**fields)


class VersionLog:
    """A table's log of manifests, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._folder = f"{table_path}/versions"
        self._last_seen = 0

    def has(self, number: int) -> bool:
        return files.exists(self._spark, self._path(number))

    def get(self, number: int) -> Version:
        if not self.has(number):
            raise FileNotFoundError(f"there is no version {number} in {self._folder}")
        return Version.from_json(files.read_text(self._spark, self._path(number)))

    def latest(self) -> Version:
        """Find the latest version by exponential search, which stays fast when a stream has published many versions."""
        number, step = self._last_seen, 1
        while step:
            if self.has(number + step):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return self.get(number)

    def publish(self, version: Version) -> Version:
        try:
            files.write_text_atomically(
                self._spark, version.to_json(), self._path(version.number)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version.number} in {self._folder} already exists"
            ) from error
        self._last_seen = version.number
        return version

    def history(self) -> DataFrame:
        return self._manifests().select("version", "published_at", "commit.*")

    def folders(self) -> DataFrame:
        """Return a (``version``, ``folder``) row for each table-managed folder that a version references."""
        managed_row_folder = when(col("rows.buckets").isNotNull(), col("rows.folder"))
        indexes = map_values("indexes")
        index_folders = concat(indexes["folder"], flatten(indexes["amendments"]))
        all_folders = concat(
            array(managed_row_folder, "commit.rejected", "commit.patch"),
            "patches",
            index_folders,
        )
        return self._manifests().select(
            "version", explode(array_compact(all_folders)).alias("folder")
        )

    def _manifests(self) -> DataFrame:
        manifests = self._spark.read.schema(_MANIFEST_SCHEMA).json(
            self._folder, mode="FAILFAST"
        )
        return manifests.withColumnRenamed("number", "version")

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
