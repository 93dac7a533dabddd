"""Merge-on-read patches: changes to a device table that are stored alongside its rows and applied at read time.

Write cost scales with the size of the feed, not the table. A table's pending patches are all of the same kind.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagtable.operators.event_time import (
    apply_sightings,
    pool_sightings,
    sighting_columns,
)
from tagtable.operators.feeds import POSITION
from tagtable.operators.tag_changes import (
    CHANGE_COLUMNS,
    apply_tag_changes,
    squash_changes,
)
from tagtable.schema import TableSpec

# Takes a table's rows and one change row per key, and returns the merged rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class PatchKind:
    """A patch type: its directory, its schema, and the functions that squash ordered patches and apply the result."""

    folder: str
    columns: Callable[[TableSpec], Mapping[str, str]]
    squash: Callable[[DataFrame], DataFrame]
    apply: Combine


TAG_CHANGE_PATCH = PatchKind(
    "patches", lambda spec: CHANGE_COLUMNS, squash_changes, apply_tag_changes
)
SIGHTING_PATCH = PatchKind(
    "sightings", sighting_columns, pool_sightings, apply_sightings
)


def get_patch_kind(folders: Sequence[str]) -> PatchKind:
    """Infer the patch kind from the directory names, defaulting to tag changes."""
    return (
        SIGHTING_PATCH
        if folders and folders[0].startswith(SIGHTING_PATCH.folder)
        else TAG_CHANGE_PATCH
    )


def write(
    changes_df: DataFrame, table_path: str, spec: TableSpec, kind: PatchKind
) -> str:
    """Write one patch and return its directory, relative to the table root."""
    folder = f"{kind.folder}/patch={secrets.randbits(63)}"
    changes_df.select(*kind.columns(spec)).sortWithinPartitions("did").write.parquet(
        f"{table_path}/{folder}"
    )
    return folder


def read(
    spark: SparkSession, table_path: str, spec: TableSpec, folders: Sequence[str]
) -> DataFrame:
    """Read patches in a single scan, adding each patch's 1-based index in ``folders`` as ``position``."""
    kind = get_patch_kind(folders)
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**kind.columns(spec), "patch": "bigint"}.items()
    )
    reader = spark.read.schema(schema).option("basePath", f"{table_path}/{kind.folder}")
    changes_df = reader.parquet(*(f"{table_path}/{folder}" for folder in folders))
    patch_ids_sql = ", ".join(f"{folder.rpartition('=')[2]}L" for folder in folders)
    return changes_df.withColumn(
        POSITION, expr(f"array_position(array({patch_ids_sql}), patch)")
    ).drop("patch")
