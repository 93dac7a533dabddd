"""Rules for normalizing raw device ids into keys.

Loads and lookups normalize differently: an id without a hyphen keeps its case in a feed but is
lowercased in an id list. Existing tables depend on both rules, so neither is changed here;
``analytics.table_quality.unreachable_devices`` finds the rows that lookups miss as a result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, md5, upper, when

from tagtable.functions.columns import ColumnOrName, as_column

MIN_LISTED_ID_LENGTH = 4


def canonical_id(did: ColumnOrName) -> Column:
    """Normalize a feed id to its storage key: uppercase if it contains a hyphen, otherwise unchanged."""
    did = as_column(did)
    return when(did.contains("-"), upper(did)).otherwise(did)


def lookup_key(line: ColumnOrName) -> Column:
    """Normalize an id list line to its lookup key: uppercase if it contains a hyphen, otherwise lowercase."""
    return canonical_id(lower(line))


def is_valid_id(did: ColumnOrName) -> Column:
    """Return whether an id is a valid key: neither null nor empty."""
    did = as_column(did)
    return did.isNotNull() & (did != "")


def is_id_line(line: ColumnOrName) -> Column:
    """Return whether an id list line meets the minimum id length, in code points."""
    return length(line) >= MIN_LISTED_ID_LENGTH


def is_held_out(did: ColumnOrName) -> Column:
    """Return whether a device is in the 3/16 test split. The split uses MD5, so any system can reproduce it."""
    return md5(did) < "3"
