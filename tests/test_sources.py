import pytest

from tagtable.operators.validation import REJECT_REASON
from tagtable.sources import files
from tagtable.sources.json_lines import parse_feed_lines
from tests.compare import collect_sorted_rows
from tests.helpers import frame

# Synthetic test data; most lines are deliberately invalid.
REJECT_REASON_BY_LINE = {
    '{"did":"a","tags":"x,y","os":1}': None,
    ' {"d\\u0069d":"a","ext":{"os":"x","did":7}}\t': None,
    '{"did":"12e45","tags":"[\\"x\\"]","os":-0}': None,
    '{"did":"true","tags":null,"os":null}': None,
    '{"did":"a","os":-2147483648}': None,
    '{"did":"a"': "malformed",
    '{"did":"a"} x': "malformed",
    '{"did":"a"}{"did":"b"}': "malformed",
    '{"did":"a"},{"did":"b"}': "malformed",
    '{"did":"a"}]': "malformed",
    '{"did":"a",}': "malformed",
    "{'did':'a'}": "malformed",
    '{did:"a"}': "malformed",
    '{"did":"a\tb"}': "malformed",
    '{"did":"a","ext":"\\q"}': "malformed",
    '{"did":"a","ext":[1,]}': "malformed",
    '{"did":"a","os":01}': "malformed",
    '{"did":"a","os":+1}': "malformed",
    '{"did":"a","os":NaN}': "malformed",
    '{"did":"a","os":tru,"tags":"x"}': "malformed",
    '{"did":"a","tags":"\\q","os":1}': "malformed",
    '{"did":"a"/**/}': "malformed",
    '[{"did":"a"}]': "malformed",
    '"a"': "malformed",
    '""': "malformed",
    "null": "malformed",
    '{"did":1}': "bad_type",
    '{"did":false}': "bad_type",
    '{"did":-1e999}': "bad_type",
    '{"did": {"a":1}}': "bad_type",
    '{"tags":["x"]}': "bad_type",
    '{"did":"a","os":"1"}': "bad_type",
    '{"did":"a","os":1.0}': "bad_type",
    '{"did":"a","os":1e2}': "bad_type",
    '{"did":"a","os":[1]}': "bad_type",
    '{"did":"a","os":99999999999999999999.0}': "bad_type",
    "{}": "no_did",
    '{"DID":"a"}': "no_did",
    '{"did":"","os":2147483648}': "no_did",
    '{"did":"a","os":2147483648}': "os_range",
    '{"did":"a","os":-99999999999999999999}': "os_range",
    '{"did":"a","os":' + "9" * 60 + "}": "os_range",
}


def test_json_lines_get_first_matching_reject_reason(spark):
    lines_df = frame(
        spark, "line string", [(line,) for line in [*REJECT_REASON_BY_LINE, "", " \t "]]
    )
    assert (
        dict(
            collect_sorted_rows(
                parse_feed_lines(lines_df).select("line", REJECT_REASON)
            )
        )
        == REJECT_REASON_BY_LINE
    )


def test_publishing_never_overwrites_existing_paths(spark, tmp_path):
    files.write_text_atomically(spark, "first é", f"{tmp_path}/note")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, "second", f"{tmp_path}/note")
    assert files.read_text(spark, f"{tmp_path}/note") == "first é"

    for count in (2, 5):
        files.publish_parquet_once(spark.range(count), f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2
