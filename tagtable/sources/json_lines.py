"""Strict parsing of JSON feed lines.

Spark's JSON parser is permissive: it ignores trailing text, continues past a malformed field, and coerces a number to
an id or an array to a tag string. Each would store invalid data, so this module rejects them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from tagtable import sizing
from tagtable.functions.ids import is_valid_id
from tagtable.functions.values import INTEGER_PATTERN, narrow_os
from tagtable.operators.validation import with_reject_reason

# Reading ``os`` as a string preserves its original form, which distinguishes 1 from 1.0 and avoids overflow.
_RECORD_SCHEMA = "struct<did: string, tags: string, os: string>"
_ENVELOPE_SCHEMA = f"values array<{_RECORD_SCHEMA}>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches non-string JSON values coerced to strings. A number that overflows a double is read as "Infinity".
_NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*|"-?Infinity")\z)'
)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``did``, ``tags``, ``os`` and a reject reason.

    Blank lines are dropped. The reason is the first that applies: ``malformed`` (not exactly one strict JSON object),
    ``bad_type``, ``no_did`` or ``os_range``. Missing fields are null, extra fields are ignored, and duplicate keys
    resolve to the last value.
    """
    line, record = col("line"), col("_record")
    os_text = record["os"]
    parsed_df = _with_parsed_record(
        sizing.repartition_if_small(lines).where(btrim(line, lit(" \t")) != "")
    )
    may_be_quoted = line.contains(concat(lit('"'), os_text, lit('"'))) | line.contains(
        "\\u00"
    )
    is_not_integer = ~os_text.rlike(INTEGER_PATTERN) | (
        may_be_quoted & _is_json_string("os")
    )
    return with_reject_reason(
        parsed_df.withColumns(
            {
                "did": record["did"],
                "tags": record["tags"],
                "os": os_text.try_cast("bigint"),
            }
        ),
        malformed=record.isNull(),
        bad_type=_is_non_string_value("did")
        | _is_non_string_value("tags")
        | is_not_integer,
        no_did=~is_valid_id("did"),
        os_range=os_text.isNotNull() & narrow_os("os").isNull(),
    ).drop("_record")


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add ``_record``, which is null unless the line is exactly one well-formed object.

    The parser stops after the first value, so the line is wrapped between two sentinel records containing its hash.
    The sentinels parse as the first and third elements only if the line holds exactly one value.
    """
    digest = xxhash64("line").cast("string")
    envelope = concat(
        lit('{"values":[{"did":"'),
        digest,
        lit('"},'),
        "line",
        lit(',{"did":"'),
        digest,
        lit('"}]}'),
    )
    start_sentinel, record, end_sentinel = (
        get("_envelope.values", i) for i in range(3)
    )
    is_valid = (
        col("_envelope.error").isNull()
        & (start_sentinel["did"] == digest)
        & (end_sentinel["did"] == digest)
    )
    parsed_df = _with_column_evaluated_once(
        lines, "_envelope", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return _with_column_evaluated_once(
        parsed_df, "_record", when(is_valid, record)
    ).drop("_envelope")


def _is_non_string_value(field: str) -> Column:
    return col(field).rlike(_NON_STRING_JSON_PATTERN) & ~_is_json_string(field)


def _is_json_string(field: str) -> Column:
    """Check whether a field is a JSON string. This re-parses the line, so it is used only for ambiguous values."""
    return schema_of_variant(from_json("line", f"{field} variant")[field]) == "STRING"


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a one-row generator, so the optimizer cannot inline it into every filter that uses it."""
    return df.select("*", inline(array(struct(expr.alias(name)))))
