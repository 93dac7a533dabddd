"""Secondary indexes: a column's (value, key) entries, hash-partitioned so that a value lookup reads one partition.

An index is rebuilt whenever the rows are written. A patch only appends a delta (amendment) of added and removed entries.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    stack,
    when,
)

from tagtable import sizing
from tagtable.operators.lookup import to_stored_literal
from tagtable.schema import TEXT_SET, TableSpec
from tagtable.store.layout import generate_folder_name
from tagtable.store.versions import IndexFiles

MAX_SLOTS = 1024

IS_NEW = "_is_new"
PREVIOUS_VALUE_COLUMN = "_previous"

_PARTITION_COLUMN = "_slot"
_CHANGE_COLUMN = "_change"


@dataclass(frozen=True)
class ColumnIndex:
    """Reads and writes the index on column ``name``, stored under the table's directory."""

    spark: SparkSession
    table_path: str
    spec: TableSpec
    name: str

    def build(self, df: DataFrame) -> IndexFiles:
        """Index all rows. Entries are range-partitioned, so even a skewed value is split evenly across tasks."""
        num_tasks = sizing.task_count(df)
        index_files = IndexFiles(
            generate_folder_name("indexes"), min(num_tasks, MAX_SLOTS)
        )
        entries_df = df.select(
            explode(self._values(col(self.name))).alias(self.name), *self.spec.key
        )
        hashed_df = entries_df.withColumn(
            _PARTITION_COLUMN, _hash_partition_id(col(self.name), index_files)
        )
        sorted_df = hashed_df.repartitionByRange(
            num_tasks, _PARTITION_COLUMN, *self._entry
        ).sortWithinPartitions(_PARTITION_COLUMN, *self._entry)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.table_path}/{index_files.folder}"
        )
        return index_files

    def amend(self, index_files: IndexFiles, changed_df: DataFrame) -> IndexFiles:
        """Write a delta of the index entries that the changed rows add and remove.

        ``PREVIOUS_VALUE_COLUMN`` holds each row's previous values, and is null for new rows.
        """
        new = self._values(col(self.name))
        old = self._values(col(PREVIOUS_VALUE_COLUMN)[self.name])
        deltas = stack(
            lit(2), array_except(new, old), lit(1), array_except(old, new), lit(-1)
        )
        deltas_df = changed_df.select(
            *self.spec.key, deltas.alias(self.name, _CHANGE_COLUMN)
        )
        entries_df = deltas_df.withColumn(self.name, explode(self.name))
        folder = generate_folder_name("indexes")
        entries_df.sortWithinPartitions(self.name).write.parquet(
            f"{self.table_path}/{folder}"
        )
        return replace(index_files, amendments=[*index_files.amendments, folder])

    def read(self, index_files: IndexFiles, value: object = None) -> DataFrame:
        """Read all entries, or only those matching ``value``. ``IS_NEW`` flags entries absent from the base index."""
        base_df = self._scan(_PARTITION_COLUMN, value, index_files.folder)
        if value is not None:
            base_df = base_df.where(
                col(_PARTITION_COLUMN)
                == _hash_partition_id(
                    to_stored_literal(self.spec, self.name, value), index_files
                )
            )
        base_df = base_df.select(*self._entry, lit(False).alias(IS_NEW))
        if not index_files.amendments:
            return base_df
        # Additions and removals of an entry alternate, so its deltas sum to -1, 0 or 1 regardless of order.
        net_deltas_df = (
            self._scan(_CHANGE_COLUMN, value, *index_files.amendments)
            .groupBy(self._entry)
            .agg(F.sum(_CHANGE_COLUMN).alias(_CHANGE_COLUMN))
        )
        retained_df = base_df.join(
            net_deltas_df.where(col(_CHANGE_COLUMN) < 0), self._entry, "left_anti"
        )
        return retained_df.union(
            net_deltas_df.where(col(_CHANGE_COLUMN) > 0).select(*self._entry, lit(True))
        )

    @property
    def _entry(self) -> list[str]:
        return [self.name, *self.spec.key]

    def _values(self, column: Column) -> Column:
        """Return the column's values to index as a non-null array."""
        values = (
            column
            if self.spec.columns[self.name] == TEXT_SET
            else when(column.isNotNull(), array(column))
        )
        return coalesce(values, array())

    def _scan(self, int_column: str, value: object, *folders: str) -> DataFrame:
        schema = f"`{self.name}` {self.spec.value_type(self.name)}, {self.spec.ddl(self.spec.key)}, {int_column} int"
        entries_df = self.spark.read.schema(schema).parquet(
            *(f"{self.table_path}/{folder}" for folder in folders)
        )
        if value is None:
            return entries_df
        return entries_df.where(
            col(self.name) == to_stored_literal(self.spec, self.name, value)
        )


def _hash_partition_id(value: Column, index_files: IndexFiles) -> Column:
    return pmod(F.hash(value), lit(index_files.slots))
