"""Compare the strict JSON parser with Python's on thousands of generated lines, a third deliberately corrupted."""

import json
import random

from tagtable.operators.validation import REJECT_REASON
from tagtable.sources.json_lines import parse_feed_lines
from tests.helpers import frame

NUMBERS = [
    "0",
    "-0",
    "-1",
    "01",
    "+1",
    "1.",
    "1.0",
    "1e2",
    "1E400",
    "NaN",
    "2147483647",
    "2147483648",
    "9" * 45,
]
STRINGS = [
    '""',
    '"1"',
    '"-1"',
    '" 1"',
    r'"1"',
    r'"a\"1\""',
    '"[1]"',
    '"true"',
    '"null"',
]
OTHER_JSON_VALUES = ["null", "true", "[]", "[1]", "{}", '{"os":1}']
DEFAULT_MEMBERS = [("did", '"d"'), ("tags", '"1"'), ("os", "1"), ("error", '"1"')]
CORRUPTION_FRAGMENTS = ["", *",][}{\" \t\\'\x01x", "/**/", '}],"values":[{']


def generate_json_line(rng):
    members = [
        f'"{name}"{rng.choice([":", " : "])}{rng.choice([default, rng.choice(NUMBERS + STRINGS + OTHER_JSON_VALUES)])}'
        for name, default in rng.sample(DEFAULT_MEMBERS, rng.randint(0, 4))
    ]
    line = "{" + ",".join(members) + "}"
    if rng.random() < 1 / 3:
        offset = rng.randrange(len(line) + 1)
        return (
            line[:offset]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + line[offset + rng.randint(0, 1) :]
        )
    return line


def verdict(line):
    """Return the expected reject reason for a line, or its parsed values if it is valid."""
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    did, tags, os = (record.get(name) for name in ("did", "tags", "os"))
    if not (
        isinstance(did, str | None)
        and isinstance(tags, str | None)
        and (os is None or type(os) is int)
    ):
        return "bad_type"
    if not did:
        return "no_did"
    return (did, tags, os) if -(2**31) <= (os or 0) < 2**31 else "os_range"


def test_strict_parser_matches_reference_parser(spark):
    rng = random.Random(1)
    lines = {
        *(generate_json_line(rng) for _ in range(20_000)),
        *NUMBERS,
        *STRINGS,
        *OTHER_JSON_VALUES,
    }
    rows = parse_feed_lines(
        frame(spark, "line string", [(line,) for line in lines])
    ).collect()
    actual = {
        row.line: row[REJECT_REASON] or (row.did, row.tags, row.os) for row in rows
    }
    assert [
        (line, actual[line]) for line in lines if actual[line] != verdict(line)
    ] == []
