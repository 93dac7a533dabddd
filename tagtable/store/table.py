"""A versioned, directory-backed table with one row per key and atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, struct
from pyspark.sql.types import StructType

from tagtable import sizing
from tagtable.functions.columns import is_true
from tagtable.functions.tags import to_tag_set
from tagtable.operators.feeds import POSITION
from tagtable.operators.lookup import KeyRange, build_key_predicate
from tagtable.schema import INSERT_MARKER, TEXT_SET, SchemaError, TableSpec
from tagtable.sources import files
from tagtable.store import layout, patches
from tagtable.store.indexes import IS_NEW, PREVIOUS_VALUE_COLUMN, ColumnIndex
from tagtable.store.patches import TAG_CHANGE_PATCH, Combine, PatchKind
from tagtable.store.versions import Commit, IndexFiles, RowFiles, Version, VersionLog

# Pending patches are merged on read. A load compacts the table when their count exceeds MAX_PATCHES, or when their
# total size exceeds both the target bytes per task and MAX_PATCH_SHARE of the stored rows' size.
MAX_PATCHES = 64
MAX_PATCH_SHARE = 0.5

# Maximum number of lookup keys to push down to the scan as an IN filter.
MAX_FILTER_KEYS = 2_000


class KeyedTable:
    """A handle to a table directory. Reads are lazy and pinned to the version they were created from.

    Only one writer at a time is supported; a concurrent writer fails with ``ConcurrentWriteError``. Old versions
    remain readable because no method deletes files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._log = VersionLog(spark, self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, raising ``FileNotFoundError`` if there is none."""
        table = cls(spark, path)
        if not table._log.has(0):
            raise FileNotFoundError(f"there is no table at {path}")
        return table

    @classmethod
    def create(cls, spark: SparkSession, path: str, spec: TableSpec) -> KeyedTable:
        """Create an empty table if it does not exist. An existing table must have the same key."""
        table = cls(spark, path)
        if not table._log.has(0):
            _check_types(spec)
            table._log.publish(Version(0, spec, Commit("create"), _utc_now_iso()))
        elif table.spec.key != spec.key:
            raise SchemaError(
                f"the table at {path} has the key {table.spec.key}, not {spec.key}"
            )
        return table

    @classmethod
    def adopt(
        cls, spark: SparkSession, path: str, spec: TableSpec, source: str
    ) -> KeyedTable:
        """Create a table over existing Parquet data without copying or modifying it. Keys must already be unique."""
        if not files.exists(spark, source):
            raise FileNotFoundError(source)
        table = cls(spark, path)
        row_files = RowFiles(
            files.qualify_path(spark, source), list(spec.columns), buckets=None
        )
        table._log.publish(Version(0, spec, Commit("adopt"), _utc_now_iso(), row_files))
        return table

    @property
    def spec(self) -> TableSpec:
        return self.version().spec

    def version(self, number: int | None = None) -> Version:
        """Return the manifest of a version, defaulting to the latest."""
        return self._log.latest() if number is None else self._log.get(number)

    def history(self) -> DataFrame:
        """Return one row per version with its publish time, action and commit metadata."""
        return self._log.history()

    def obsolete_folders(self, keep_from: int | None = None) -> DataFrame:
        """Return the ``path`` of each data folder referenced only by versions before ``keep_from`` (default: latest).

        Deleting these folders reclaims storage and physically removes erased data. Deletion is left to the storage
        owner, who knows when all readers have finished. Adopted files are external to the table and are never listed.
        """
        last_references = (
            self._log.folders().groupBy("folder").agg(F.max("version").alias("version"))
        )
        obsolete = last_references.where(
            col("version") < self.version(keep_from).number
        )
        return obsolete.select(concat_ws("/", lit(self.path), "folder").alias("path"))

    def read(self, number: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        version = self.version(number)
        return self._state(version).select(version.spec.visible)

    def read_key(self, *key_values: object) -> DataFrame:
        """Read the row matching a full key, or the rows matching a partition key and clustering prefix."""
        version = self.version()
        return self._read_where(version, build_key_predicate(version.spec, key_values))

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose key is in ``lookup_df``, for joining the two without shuffling the table.

        A small set of keys is pushed down as a filter to enable bucket pruning.
        """
        version = self.version()
        spec = version.spec
        rows = self._stored_rows(version)
        if version.buckets and sizing.is_small(lookup_df) and not sizing.is_small(rows):
            keys = [
                row[0]
                for row in lookup_df.select(spec.partition_key)
                .distinct()
                .take(MAX_FILTER_KEYS + 1)
            ]
            if len(keys) <= MAX_FILTER_KEYS:
                return self._read_where(version, col(spec.partition_key).isin(keys))
        if version.patches:
            rows = self._state_of_keys(version, lookup_df.select(spec.key).distinct())
        return rows.select(spec.visible)

    def read_range(self, key_range: KeyRange) -> DataFrame:
        """Read the rows in a range of clustering values, within one partition or across all partitions."""
        version = self.version()
        return self._read_where(version, key_range.condition(version.spec))

    def read_index(
        self,
        name: str,
        value: object = None,
        number: int | None = None,
        *,
        new_since: int | None = None,
    ) -> DataFrame:
        """Read the (value, key) entries of a column's index, optionally filtered to one value.

        Passing ``new_since`` adds an ``is_new`` column that flags entries missing from that earlier version's index.
        """
        version = self.version(number)
        if name not in version.indexes:
            raise SchemaError(f"column {name!r} has no index")
        entries = self._index(version, name).read(version.indexes[name], value)
        if new_since is None:
            return entries.drop(IS_NEW)
        if self.version(new_since).indexes.get(name) == replace(
            version.indexes[name], amendments=[]
        ):
            return entries.withColumnRenamed(IS_NEW, "is_new")
        baseline = self.read_index(name, value, new_since)
        joined = entries.join(
            baseline.withColumn("_is_old", lit(True)), baseline.columns, "left"
        )
        return joined.select(*baseline.columns, (~is_true("_is_old")).alias("is_new"))

    def read_patches(self, folders: Sequence[str]) -> DataFrame:
        """Read patches of a single kind, adding each patch's 1-based index in ``folders`` as ``position``."""
        return patches.read(self.spark, self.path, self.spec, folders)

    def read_rejected(self, number: int | None = None) -> DataFrame:
        """Read the rows quarantined by the job that published a version, with their rejection reasons."""
        version = self.version(number)
        if version.commit.rejected is None:
            raise FileNotFoundError(
                f"version {version.number} ({version.commit.action}) set no rows aside"
            )
        return self.spark.read.parquet(self._inside(version.commit.rejected))

    def set_aside(self, rejected: DataFrame) -> str:
        """Write rejected rows to a quarantine folder and return the folder to record in the ``Commit``."""
        folder = layout.generate_folder_name("rejected")
        rejected.write.parquet(self._inside(folder))
        return folder

    def merge(self, changes: DataFrame, merge_fn: Combine, commit: Commit) -> Version:
        """Publish ``merge_fn(rows, changes)``, which joins the two on the key. ``changes`` must have one row per key.

        Both inputs to ``merge_fn`` are partitioned by bucket, so neither the join nor the write shuffles the table.
        """
        version = self.version()
        return self._merge(version, self._state(version), changes, merge_fn, commit)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], commit: Commit
    ) -> Version:
        """Publish ``transform(rows)``, which may change keys but must keep them unique."""
        version = self.version()
        rows = transform(self._state(version))
        buckets = layout.bucket_count(version.buckets, rows)
        return self._publish_rows(
            version, rows.repartition(buckets, *version.spec.key), buckets, commit
        )

    def merge_tag_changes(self, changes: DataFrame, commit: Commit) -> Version:
        """Rewrite a device table, applying any pending patches followed by the given net changes."""
        version = self.version()
        changes = changes.select(*TAG_CHANGE_PATCH.columns(version.spec))
        if (
            not version.patches
            or patches.get_patch_kind(version.patches) != TAG_CHANGE_PATCH
        ):
            return self._merge(
                version, self._state(version), changes, TAG_CHANGE_PATCH.apply, commit
            )
        latest_changes = changes.withColumn(POSITION, lit(len(version.patches) + 1))
        changes = TAG_CHANGE_PATCH.squash(
            self.read_patches(version.patches).unionByName(latest_changes)
        )
        return self._merge(
            version, self._stored_rows(version), changes, TAG_CHANGE_PATCH.apply, commit
        )

    def stage_patch(
        self, changes: DataFrame, kind: PatchKind = TAG_CHANGE_PATCH
    ) -> str:
        """Write device table changes as an unpublished patch without reading the table's rows. Return its folder."""
        return patches.write(changes, self.path, self.spec, kind)

    def publish_patch(self, folder: str, commit: Commit) -> Version:
        """Publish a staged patch together with the corresponding index updates.

        The table is compacted only if pending patches exceed the count or size threshold, or are of a different kind.
        """
        version = self.version()
        commit = replace(commit, patch=folder)
        if version.patches and patches.get_patch_kind(
            version.patches
        ) != patches.get_patch_kind([folder]):
            version = self.compact()
        pending = [*version.patches, folder]
        patch_bytes = version.patch_bytes + files.get_size_bytes(
            self.spark, self._inside(folder)
        )
        if len(pending) > MAX_PATCHES or self._outweighs_rows(version, patch_bytes):
            return self._fold_in_patches(replace(version, patches=pending), commit)
        indexes = self._amend_indexes(version, folder)
        return self._publish(
            version, commit, patches=pending, patch_bytes=patch_bytes, indexes=indexes
        )

    def compact(self) -> Version:
        """Rewrite the stored rows with pending patches applied and dropped columns removed."""
        version = self.version()
        commit = Commit("compact")
        return (
            self._fold_in_patches(version, commit)
            if version.patches
            else self.rewrite(lambda rows: rows, commit)
        )

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by republishing its schema, rows and indexes. No data is copied.

        Progress for streams and recorded runs is preserved, so rolled-back data is not loaded again.
        """
        target = self.version(number)
        fields = {
            name: getattr(target, name)
            for name in ("spec", "rows", "patches", "patch_bytes", "indexes")
        }
        return self._publish(
            self.version(), Commit("restore", {"version": number}), **fields
        )

    def record(self, commit: Commit) -> Version:
        """Publish a metadata-only version to record an outcome, such as a failed run, in the history."""
        return self._publish(self.version(), commit)

    def truncate(self) -> Version:
        """Remove all rows, keeping the table's schema, key and index definitions."""
        version = self.version()
        indexes = self._build_indexes(replace(version, rows=None))
        return self._publish(
            version,
            Commit("truncate"),
            rows=None,
            patches=[],
            patch_bytes=0,
            indexes=indexes,
        )

    def add_column(self, name: str, declared_type: str) -> Version:
        """Add a column that is null for all existing rows. No data is rewritten."""
        return self.add_columns({name: declared_type})

    def add_columns(self, declared_types: Mapping[str, str]) -> Version:
        """Add multiple columns in a single version. They are null for all existing rows."""
        version = self.version()
        spec = version.spec
        for name, declared_type in declared_types.items():
            spec = spec.with_column(name, declared_type)
        _check_types(spec)
        return self._publish(
            version,
            Commit("add_column", {"column": ", ".join(declared_types)}),
            spec=spec,
        )

    def drop_column(self, name: str) -> Version:
        """Drop a non-key column and its index. Its stored values are ignored on read and omitted by ``compact``."""
        version = self.version()
        spec = version.spec.without_column(name)
        if version.patches:
            version = self.compact()
        rows = version.rows and replace(
            version.rows, columns=[c for c in version.rows.columns if c != name]
        )
        indexes = {
            column: index for column, index in version.indexes.items() if column != name
        }
        return self._publish(
            version,
            Commit("drop_column", {"column": name}),
            spec=spec,
            rows=rows,
            indexes=indexes,
        )

    def create_index(self, name: str) -> Version:
        """Create an index on a non-key column. Every subsequent version is published with an up-to-date index."""
        version = self.version()
        if name not in version.spec.cells:
            raise SchemaError(f"only {version.spec.cells} can be indexed, not {name!r}")
        if name in version.indexes:
            return version
        indexes = {
            **version.indexes,
            name: self._index(version, name).build(self._state(version)),
        }
        return self._publish(
            version, Commit("create_index", {"column": name}), indexes=indexes
        )

    def drop_index(self, name: str) -> Version:
        """Drop a column's index if it exists."""
        version = self.version()
        indexes = {
            column: index for column, index in version.indexes.items() if column != name
        }
        return self._publish(
            version, Commit("drop_index", {"column": name}), indexes=indexes
        )

    def _state(self, version: Version) -> DataFrame:
        """Return a version's rows with pending patches applied, including internal metadata columns."""
        rows = self._stored_rows(version)
        key = version.spec.key
        if not version.patches:
            return rows
        apply = patches.get_patch_kind(version.patches).apply
        changes = self._pending_changes(version)
        if version.buckets or sizing.is_small(rows) or not sizing.is_small(changes):
            return apply(rows, _repartition_by_bucket(changes, version))
        # Adopted files are not bucketed, so broadcast the patch keys and merge only the few affected rows.
        affected = broadcast(changes.select(key))
        return rows.join(affected, key, "left_anti").unionByName(
            apply(rows.join(affected, key, "left_semi"), changes)
        )

    def _narrowed_state(
        self, version: Version, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter rows and patches before merging them, since Spark cannot push filters through the full outer join."""
        rows = filter_fn(self._stored_rows(version))
        if not version.patches:
            return rows
        return patches.get_patch_kind(version.patches).apply(
            rows, filter_fn(self._pending_changes(version))
        )

    def _state_of_keys(self, version: Version, keys: DataFrame) -> DataFrame:
        partitioned_keys = _repartition_by_bucket(keys, version)
        return self._narrowed_state(
            version, lambda df: df.join(partitioned_keys, version.spec.key, "left_semi")
        )

    def _read_where(self, version: Version, key_filter: Column) -> DataFrame:
        spec = version.spec

        def filter_by_key(df: DataFrame) -> DataFrame:
            # Spark only prunes buckets when a downstream operator, here dropDuplicates, uses the bucketing.
            filtered = df.where(key_filter)
            return (
                filtered.dropDuplicates(spec.key)
                if version.buckets and not spec.clustering
                else filtered
            )

        return self._narrowed_state(version, filter_by_key).select(spec.visible)

    def _stored_rows(self, version: Version) -> DataFrame:
        spec, row_files = version.spec, version.rows
        if row_files is None:
            return self._no_rows(spec)
        schema = spec.ddl(row_files.columns)
        if row_files.buckets is None:
            set_columns = {
                name: to_tag_set(name)
                for name in row_files.columns
                if spec.columns[name] == TEXT_SET
            }
            rows = (
                self.spark.read.schema(schema)
                .parquet(row_files.folder)
                .withColumns(set_columns)
            )
        else:
            rows = layout.read_buckets(
                self.spark,
                self._inside(row_files.folder),
                schema,
                spec.key,
                row_files.buckets,
            )
        return _align_to_schema(rows, spec)

    def _no_rows(self, spec: TableSpec) -> DataFrame:
        # Literal null keys would be constant-folded into join conditions, forcing a nested loop join.
        nulls = ", ".join(
            f"CAST(NULL AS {spec.stored_type(name)})" for name in spec.key
        )
        return _align_to_schema(
            self.spark.sql(f"VALUES ({nulls})").toDF(*spec.key).where(lit(False)), spec
        )

    def _pending_changes(self, version: Version) -> DataFrame:
        kind = patches.get_patch_kind(version.patches)
        changes = patches.read(self.spark, self.path, version.spec, version.patches)
        return (
            kind.squash(changes) if len(version.patches) > 1 else changes.drop(POSITION)
        )

    def _outweighs_rows(self, version: Version, patch_bytes: int) -> bool:
        if patch_bytes <= sizing.get_setting(self.spark, sizing.BYTES_PER_TASK):
            return False
        return patch_bytes > MAX_PATCH_SHARE * (
            sizing.get_input_bytes(self._stored_rows(version)) or 0
        )

    def _fold_in_patches(self, version: Version, commit: Commit) -> Version:
        apply = patches.get_patch_kind(version.patches).apply
        return self._merge(
            version,
            self._stored_rows(version),
            self._pending_changes(version),
            apply,
            commit,
        )

    def _merge(
        self,
        version: Version,
        rows: DataFrame,
        changes: DataFrame,
        merge_fn: Combine,
        commit: Commit,
    ) -> Version:
        key = version.spec.key
        buckets = layout.bucket_count(version.buckets, rows, changes)
        # Spark skips the first repartition when the stored rows already have this bucketing.
        merged = merge_fn(
            rows.repartition(buckets, *key), changes.repartition(buckets, *key)
        )
        return self._publish_rows(version, merged, buckets, commit)

    def _publish_rows(
        self, version: Version, rows: DataFrame, buckets: int, commit: Commit
    ) -> Version:
        spec = version.spec
        rows = _align_to_schema(rows, spec)
        row_files = RowFiles(layout.generate_folder_name("rows"), rows.columns, buckets)
        layout.write_buckets(rows, self._inside(row_files.folder), spec.key, buckets)
        indexes = self._build_indexes(replace(version, rows=row_files))
        return self._publish(
            version, commit, rows=row_files, patches=[], patch_bytes=0, indexes=indexes
        )

    def _index(self, version: Version, name: str) -> ColumnIndex:
        return ColumnIndex(self.spark, self.path, version.spec, name)

    def _build_indexes(self, version: Version) -> dict[str, IndexFiles]:
        return {
            name: self._index(version, name).build(self._stored_rows(version))
            for name in version.indexes
        }

    def _amend_indexes(self, version: Version, patch: str) -> dict[str, IndexFiles]:
        if not version.indexes:
            return {}
        changes = _repartition_by_bucket(
            self._pending_changes(replace(version, patches=[patch])), version
        )
        affected = self._state_of_keys(version, changes.select(version.spec.key))
        updated = patches.get_patch_kind([patch]).apply(
            affected.withColumn(PREVIOUS_VALUE_COLUMN, struct(*version.indexes)),
            changes,
        )
        return {
            name: self._index(version, name).amend(index, updated)
            for name, index in version.indexes.items()
        }

    def _publish(self, previous: Version, commit: Commit, **updates: object) -> Version:
        progress = {**previous.progress, **commit.progress}
        next_version = replace(
            previous,
            number=previous.number + 1,
            commit=commit,
            published_at=_utc_now_iso(),
            progress=progress,
            **updates,
        )
        return self._log.publish(next_version)

    def _inside(self, folder: str) -> str:
        return f"{self.path}/{folder}"


def _check_types(spec: TableSpec) -> None:
    try:
        StructType.fromDDL(spec.ddl(list(spec.columns)))
    except ParseException as error:
        raise SchemaError(f"not every type in {spec.columns} is known") from error


def _align_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select columns in schema order, filling missing ones with null and defaulting the insert marker to true."""
    input_columns = set(rows.columns)
    column_exprs = [
        (
            f"`{name}`"
            if name in input_columns
            else f"CAST(NULL AS {spec.stored_type(name)}) AS `{name}`"
        )
        for name in spec.columns
    ]
    marker_expr = (
        f"coalesce({INSERT_MARKER}, true)" if INSERT_MARKER in input_columns else "true"
    )
    return rows.selectExpr(*column_exprs, f"{marker_expr} AS {INSERT_MARKER}")


def _repartition_by_bucket(df: DataFrame, version: Version) -> DataFrame:
    """Repartition ``df`` to match the table's bucketing. Otherwise Spark may shuffle the table to match ``df``."""
    return df.repartition(version.buckets, *version.spec.key) if version.buckets else df


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()
