"""Schema and primary key definitions for keyed tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

UUID = "uuid"
TEXT_SET = "set<text>"
BLOB = "blob"
VARINT = "varint"

# Maps declared column types to Spark storage types. Any other type name is treated as Spark DDL.
STORED_TYPES = {
    "text": "string",
    UUID: "string",
    VARINT: "decimal(38,0)",
    BLOB: "binary",
    TEXT_SET: "array<string>",
}

# Stored with every row. When all non-key columns become null, an inserted row is retained,
# while a row created only by updates is deleted.
INSERT_MARKER = "_inserted"

_COLUMN_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")


class SchemaError(ValueError):
    """Raised when a table definition, or a request against one, is invalid."""


@dataclass(frozen=True)
class TableSpec:
    """The columns and the primary key of a table.

    ``columns`` maps each name to its declared type, in table order. Columns that start with an underscore
    are internal: they are stored, but excluded from reads. The first ``key`` column is the partition key;
    the others are clustering columns, which order the rows within a partition.
    """

    columns: Mapping[str, str]
    key: Sequence[str]

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", dict(self.columns))
        object.__setattr__(self, "key", list(self.key))
        for name in self.columns:
            if name == INSERT_MARKER or not _COLUMN_NAME_PATTERN.fullmatch(name):
                raise SchemaError(
                    f"{name!r} cannot be a column name; use lower-case letters, digits and _"
                )
        if not self.key or len(set(self.key)) < len(self.key):
            raise SchemaError("a key needs at least one column and cannot repeat one")
        for name in self.key:
            self.require_column(name)

    @property
    def partition_key(self) -> str:
        return self.key[0]

    @property
    def clustering(self) -> list[str]:
        return list(self.key[1:])

    @property
    def visible(self) -> list[str]:
        """The columns exposed to readers."""
        return [name for name in self.columns if not name.startswith("_")]

    @property
    def cells(self) -> list[str]:
        """The visible non-key columns."""
        return [name for name in self.visible if name not in self.key]

    def stored_type(self, name: str) -> str:
        """Return the Spark type of a column as DDL."""
        declared_type = "boolean" if name == INSERT_MARKER else self.columns[name]
        return STORED_TYPES.get(declared_type, declared_type)

    def value_type(self, name: str) -> str:
        """Return the Spark element type of a set column, or the storage type of any other column."""
        return "string" if self.columns[name] == TEXT_SET else self.stored_type(name)

    def ddl(self, names: Sequence[str]) -> str:
        """Return the Spark DDL schema for the given columns."""
        return ", ".join(f"`{name}` {self.stored_type(name)}" for name in names)

    def require_column(self, name: str) -> None:
        if name not in self.columns:
            raise SchemaError(
                f"there is no column {name!r}; the table has {self.visible}"
            )

    def with_column(self, name: str, declared_type: str) -> TableSpec:
        if name in self.columns:
            raise SchemaError(f"column {name!r} already exists")
        return replace(self, columns={**self.columns, name: declared_type})

    def without_column(self, name: str) -> TableSpec:
        self.require_column(name)
        if name in self.key:
            raise SchemaError(f"key column {name!r} cannot be dropped")
        return replace(
            self,
            columns={
                column: dtype
                for column, dtype in self.columns.items()
                if column != name
            },
        )


DEVICE_TAGS = TableSpec({"did": "text", "tag": TEXT_SET, "os": "int"}, key=["did"])

LEGACY_TAGS = TableSpec({"did": "text", "tag": "text", "os": "int"}, key=["did"])

WORD_COUNTS = TableSpec({"word": "text", "cnt": "int"}, key=["word"])

STUDENTS = TableSpec(
    {
        "student_id": "bigint",
        "student_name": "text",
        "student_city": "text",
        "student_fees": VARINT,
        "student_phone": VARINT,
    },
    key=["student_id"],
)

SONGS = TableSpec(
    {
        "id": UUID,
        "title": "text",
        "album": "text",
        "artist": "text",
        "tags": TEXT_SET,
        "data": BLOB,
    },
    key=["id"],
)

PLAYLISTS = TableSpec(
    {"id": UUID, "title": "text", "album": "text", "artist": "text", "song_id": UUID},
    key=["id", "title", "album", "artist"],
)
