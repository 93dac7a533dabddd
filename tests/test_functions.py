import pytest
from pyspark.sql.functions import col

from tagtable.functions import ids, tags, values
from tests.helpers import frame


def evaluate(spark, data_type, function, inputs):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", [(x,) for x in inputs])
        .select(function("x"))
        .collect()
    ]


def assert_maps(spark, data_type, function, cases):
    assert evaluate(spark, data_type, function, [value for value, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_canonical_id_uppercases_only_hyphenated_ids(spark):
    cases = [
        ("aa-01", "AA-01"),
        ("Cc03", "Cc03"),
        (" é-ß ", " É-SS "),
        ("", ""),
        (None, None),
    ]
    assert_maps(spark, "string", ids.canonical_id, cases)


def test_lookup_key_uppercases_hyphenated_ids_and_lowercases_others(spark):
    assert_maps(
        spark,
        "string",
        ids.lookup_key,
        [("aA-01", "AA-01"), ("Cc03", "cc03"), ("БОКС ", "бокс ")],
    )


def test_line_length_is_counted_in_code_points(spark):
    assert_maps(
        spark,
        "string",
        ids.is_id_line,
        [("abc", False), ("abc ", True), ("😀😀😀", False), ("", False)],
    )


def test_split_tags_preserves_all_tokens(spark):
    assert_maps(
        spark,
        "string",
        tags.split_tags,
        [("n,, m,n,", ["n", "", " m", "n", ""]), ("", [""]), (None, None)],
    )


@pytest.mark.parametrize("given_as", [str, col])
def test_tag_sets_are_distinct_null_free_and_in_code_point_order(spark, given_as):
    cases = [
        (["b", None, "B", "b", ""], ["", "B", "b"]),
        (["😀", "～"], ["～", "😀"]),
        ([None], None),
        ([], None),
    ]
    assert_maps(
        spark,
        "array<string>",
        lambda col_name: tags.to_tag_set(given_as(col_name)),
        [*cases, (None, None)],
    )


def test_tag_predicates_are_never_null(spark):
    def build_predicate(col_name):
        return tags.has_tag_prefix("x:", "y:", tags=col_name) | ~tags.has_tag(
            "a", "b", tags=col_name
        )

    assert_maps(
        spark,
        "array<string>",
        build_predicate,
        [(None, True), (["a"], False), (["b", "y:1"], True), (["A"], True)],
    )


def test_os_codes_do_not_wrap_on_int32_overflow(spark):
    assert_maps(
        spark,
        "bigint",
        values.narrow_os,
        [(2**31 - 1, 2**31 - 1), (2**32 + 1, None), (None, None)],
    )
    assert_maps(
        spark,
        "bigint",
        values.exceeds_int32,
        [(-(2**31), False), (2**31, True), (None, False)],
    )


def test_uuid_and_blob_parsing_requires_full_match(spark):
    uuid = "0123abcd-0000-4000-8000-00000000000f"
    assert_maps(
        spark,
        "string",
        values.parse_uuid,
        [(uuid.upper(), uuid), (uuid + "\n", None), (uuid[1:], None)],
    )
    assert_maps(
        spark,
        "string",
        values.parse_blob,
        [("0x", b""), ("0xFf00", b"\xff\x00"), ("0xf", None), ("ff", None)],
    )
