"""Generate a small dataset dominated by edge cases: nulls, duplicates, ties, hot keys and malformed input.

All data, including the malformed lines, is synthetic.
"""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tagtable.sources.dataset import SCHEMAS
from tests.helpers import write_rows

START_TIME = datetime(2024, 3, 8, 23, 59, 30, tzinfo=UTC)
HOT_ID = "00000000-0000-0000-0000-000000000000"
HOT_PLAYLIST = "00000000-0000-4000-8000-000000000001"

EDGE_CASE_IDS = [
    "",
    "0",
    "ab",
    "AB",
    " pad",
    "Cc03",
    "cc03",
    "CC03",
    "aa-01",
    "AA-01",
    "télé-1",
    "TÉLÉ-1",
    "бокс",
    "😀😀😀",
]
IDS = [HOT_ID, *EDGE_CASE_IDS, *(f"dev{number:03d}" for number in range(70))]

# The last two tags sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_TAGS = ["", " a", "A", "a", "～", "😀"]
TAGS = [
    *EDGE_CASE_TAGS,
    "spend:high",
    "spend:mid",
    "spend:low",
    "age:18-24",
    "int:travel.01",
    "int:autos.02",
    "int:pets.03",
]
RARE_TAGS = [f"cmp:{number:02d}" for number in range(24)]

MALFORMED_LINES = [
    "",
    " \t",
    "export stopped",
    '{"did":"dev001","tags":"a"',
    '{"did":"dev001"} trailing',
    '{"did":"dev001",}',
    "{'did':'dev001'}",
    '[{"did":"dev001"}]',
    '{"did":"dev001","os":NaN}',
    '{"did":17,"os":1}',
    '{"did":"dev001","tags":["a"]}',
    '{"did":"dev001","os":"1"}',
    '{"did":"dev001","os":1.0}',
    '{"did":"dev001","os":99999999999999999999}',
    '{"DID":"dev001"}',
]

STUDENT_VALUE_COLUMNS = [
    "student_name",
    "student_city",
    "student_fees",
    "student_phone",
]
UUIDS = [f"{number:08x}-abcd-4000-8000-00000000000a" for number in range(12)]
INVALID_UUIDS = [None, "", "not-a-uuid", UUIDS[0] + "\n", UUIDS[0].replace("-", "")]


class RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, rate=0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def device(self):
        return self.pick(HOT_ID, self.choice(EDGE_CASE_IDS), self.choice(IDS))

    def tag_text(self):
        return self.mostly(
            ",".join(self.choices(TAGS, k=self.randint(1, 4))), None, "", ","
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = RandomDataGenerator(seed)
    for name, rows in {
        **_generate_device_tables(rng),
        **_generate_feed_tables(rng),
        **_generate_client_tables(rng),
        **_generate_student_tables(rng),
        **_generate_music_tables(rng),
    }.items():
        write_rows(output_dir / f"{name}.parquet", SCHEMAS[name], rows)


def _generate_device_tables(rng):
    def generate_tags(index):
        chained_tags = RARE_TAGS[index % 8 : index % 8 + 2]
        default_tags = rng.choices(TAGS, k=rng.randint(1, 4)) + chained_tags
        return rng.mostly(
            default_tags,
            None,
            [],
            [None],
            [*default_tags, None],
            rng.sample(RARE_TAGS[12:], 11),
            rate=0.25,
        )

    stored_ids = [did for did in IDS[1:] if did == "" or rng.random() < 0.8]
    devices = [
        (did, generate_tags(index), rng.pick(0, 1, 2, 99, None))
        for index, did in enumerate(stored_ids)
    ]
    return {
        "device_tags": [(HOT_ID, TAGS + RARE_TAGS, None), *devices],
        "legacy_tags": [
            (did, rng.tag_text(), rng.pick(0, 1, None)) for did in IDS[:40]
        ],
    }


def _generate_feed_tables(rng):
    api_types = [None, "RDD", "rdd", "other", "rdd", "DataFrame"]
    flags = zip(
        api_types, ["remove", "Add", "remove", "overwrite", None, "x"], strict=True
    )
    runs = []
    for run_id, (is_json, flag) in enumerate(
        itertools.product((False, True, False), flags)
    ):
        started_at = START_TIME + timedelta(hours=rng.pick(0, 0, 1, 7, 30, 31))
        runs.append(
            (run_id, started_at, f"provider_{rng.choice('abc')}", "-", is_json, *flag)
        )

    def generate_values(run_id):
        """Generate (did, tags, os). Most runs get only valid values, because one invalid record fails a run."""
        if run_id % 5 == 4:
            return (
                rng.mostly(rng.device(), None),
                rng.tag_text(),
                rng.pick(0, 1, None, 2**31, -(2**31) - 1),
            )
        return (
            rng.device() or "dev000",
            rng.tag_text(),
            rng.pick(0, 1, 2, 2**31 - 1, -(2**31)),
        )

    # Run 17 has no records, and run 19 is missing from load_runs.
    parquet_runs = [0, 1, 2, 3, 4, 5, 12, 13, 14, 15, 16, 19]
    records, lines = [], []
    for seq in rng.sample(range(-500, 5000), 500):
        run_id = rng.choice(parquet_runs)
        op = rng.mostly(
            rng.pick("append", "ADD", "append", "Remove", "remove", "overwrite"),
            None,
            "merge",
            "upsert",
        )
        seen_at = rng.mostly(
            START_TIME
            + timedelta(hours=rng.pick(-24, -23, 6, 24), seconds=rng.pick(0, 30)),
            None,
        )
        records.append((seq, run_id, op, *generate_values(run_id), seen_at))
    for seq in rng.sample(range(1000), 150):
        run_id = rng.randint(6, 10)
        payload = dict(
            zip(("did", "tags", "os"), generate_values(run_id), strict=True),
            ext={"os": 'build "b"', "did": [1]},
        )
        lines.append(
            (seq, run_id, json.dumps(payload, ensure_ascii=rng.pick(True, False)))
        )
    lines += [
        (1000 + index, 9, line) for index, line in enumerate(MALFORMED_LINES * 2)
    ] + [(2000, 7, "  ")]
    return {
        "load_runs": runs,
        "tag_feed": rng.with_copies(records),
        "feed_lines": lines,
    }


def _generate_client_tables(rng):
    def generate_id_line():
        did = rng.pick(str.upper, str.lower, str)(rng.device())
        return rng.mostly(
            did, f" {did}", f'"{did}",1', f"{did}\t", "device_id", "abc", rate=0.3
        )

    def generate_timestamp():
        seconds = rng.pick(
            rng.randrange(0, 60, 5), rng.randrange(0, 400, 10), rng.uniform(0, 90)
        )
        return START_TIME + timedelta(hours=rng.pick(-1, 0, 0, 0, 30), seconds=seconds)

    list_names = ["list_01", "list_02", "optout", "007", "", "a b+c%20/d=é"]
    lookups = [
        (
            number,
            rng.pick(1, 1, 2, 3),
            generate_timestamp(),
            rng.pick("h1", "h1", "h2", "none", None),
            rng.device(),
        )
        + (rng.mostly(rng.randint(0, 40), None), rng.random() < 0.7)
        for number in range(400)
    ] + [(900, 4, START_TIME, "h3", "dev001", 5, False)]
    samples = [
        (
            number,
            rng.pick(1, 1, 2),
            generate_timestamp(),
            rng.pick("h1", "h1", "h2"),
            rng.mostly(2, 0, -1, 2**31 - 1),
        )
        + (rng.pick(0, 7, 8, 8, 9, 10, 2**31 - 1, -3), rng.mostly(5, 2**31 - 1))
        for number in rng.sample(range(1000), 300)
    ]
    return {
        "id_lines": [(rng.choice(list_names), generate_id_line()) for _ in range(300)]
        + [("only_short", "ab")],
        "lookup_log": rng.with_copies(lookups),
        "host_samples": rng.with_copies(samples),
    }


def _generate_student_tables(rng):
    def generate_values():
        numbers = (None, Decimal(0), Decimal(-5), Decimal(10**37))
        city = rng.pick(None, "", "Velmorra", "Velmorra", "velmorra", "Velmorra ")
        return (
            rng.pick(None, *EDGE_CASE_TAGS),
            city,
            rng.choice(numbers),
            rng.choice(numbers),
        )

    def generate_change(index):
        op = rng.mostly(
            rng.pick("insert", "update", "update", "delete_cells", "delete_row"),
            "INSERT",
            rate=0.02,
        )
        edge_case_cols = (
            None,
            [None],
            ["student_id"],
            ["student_email"],
            ["student_email"],
            ["Student_Name"],
        )
        cols = rng.mostly(
            rng.sample(STUDENT_VALUE_COLUMNS, rng.randint(0, 3)), *edge_case_cols
        )
        student_id = rng.mostly(
            rng.pick(3, index // 4 % 70, rng.randrange(70)), None, rate=0.02
        )
        return (
            index,
            index // 4,
            op,
            student_id,
            cols,
            *generate_values(),
            rng.pick(None, "x@example.test"),
        )

    return {
        "students": [(student_id, *generate_values()) for student_id in range(40)]
        + [(99, None, None, None, None)],
        "student_changes": rng.with_copies(
            [generate_change(index) for index in range(400)]
        ),
    }


def _generate_music_tables(rng):
    def perturb_uuid(valid_uuid):
        return rng.mostly(rng.pick(str.upper, str)(valid_uuid), *INVALID_UUIDS)

    def generate_text_fields():
        return [
            rng.mostly(rng.pick(*options), None, rate=0.05)
            for options in (["Interlude", *EDGE_CASE_TAGS], "xy", "pq")
        ]

    def generate_playlist_write(seq):
        playlist_id = perturb_uuid(rng.pick(HOT_PLAYLIST, rng.choice(UUIDS[:4])))
        if rng.random() < 0.88:
            return (
                seq,
                rng.mostly("insert", "update", rate=0.02),
                playlist_id,
                *generate_text_fields(),
                perturb_uuid(rng.choice(UUIDS)),
            )
        prefix_length = rng.pick(0, 1, 1, 2, 2, 2, 3, 3, 3)
        return (
            seq,
            "delete",
            playlist_id,
            *generate_text_fields()[:prefix_length],
            *[None] * (3 - prefix_length),
            rng.pick(None, "junk"),
        )

    def generate_song_insert(seq):
        row = seq, perturb_uuid(rng.choice(UUIDS[:9])), *generate_text_fields()
        tags = rng.mostly(rng.choices(TAGS, k=3), None, [], ["a", None], rate=0.3)
        return (
            *row,
            tags,
            rng.pick(None, None, "0x", "0xAbCd", "0xabc", "0X00", "0x0\n"),
        )

    return {
        "song_inserts": rng.with_copies(
            [generate_song_insert(seq) for seq in range(60)]
        ),
        "playlist_writes": rng.with_copies(
            [generate_playlist_write(seq) for seq in range(400)]
        ),
    }
