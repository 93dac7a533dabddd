"""Keyed tables stored as Parquet directories and updated by committing one new version at a time."""

from tagtable.store.table import KeyedTable
from tagtable.store.versions import Commit, ConcurrentWriteError

__all__ = ["Commit", "ConcurrentWriteError", "KeyedTable"]
