"""Synthetic test corpora, including edge cases that operators encounter in real data."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "sk rø vik ja nd el ho lm by gr".split(),
    "south": "ma ri to la ción es pe qui do za".split(),
    "east": "ко ва ни ст ро де мы за лу чи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !!",
    "one",
    "a\u00a0b \x00 c\x1fd 😀 e\u0301",
    "x" * 300,
    " lead  and trail \r\n",
]

# Names that collide with operators' temporary or output columns, plus two that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "_key",
    "_result",
    "_starts",
    "count",
    "size",
    "bucket",
    "score",
    "rank",
    "draw",
]
CONFLICTING_COLUMNS += ["a.b", "c d"]


def generate_text(rng: random.Random, n_words: int, lang: str = "south") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def texts(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return frame(spark, TEXTS_SCHEMA, list(rows)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )
