"""Maintain, read and analyse large keyed tables on Spark, primarily tables that map each device to a set of tags."""

from tagtable.jobs.loader import load_feed, replay_mutations
from tagtable.schema import DEVICE_TAGS, SchemaError, TableSpec
from tagtable.session import build_session
from tagtable.store import KeyedTable

__all__ = [
    "DEVICE_TAGS",
    "KeyedTable",
    "SchemaError",
    "TableSpec",
    "build_session",
    "load_feed",
    "replay_mutations",
]
