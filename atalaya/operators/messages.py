"""Serialize rows to keyed JSON messages and deserialize them, in batch or streaming queries."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from atalaya.functions import evaluate_once
from atalaya.functions.text import has_text, is_full_match

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches text whose JSON strings are all terminated, with no control characters or invalid escapes.
_VALID_JSON_STRINGS_PATTERN = (
    r'(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+'
)


def encode_messages(
    df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as UTF-8 ``msg_key`` and ``msg_value`` bytes, then ``passthrough_cols``.

    The value is a JSON object of ``value_cols`` in order, including nulls. Empty keys become null.
    """
    value = F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"})
    return df.select(
        F.when(has_text(key_col), F.col(key_col).cast("binary")).alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        *passthrough_cols,
    )


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``msg_value`` into the fields of ``schema`` and add a ``readable`` flag.

    A value is readable if it is exactly one complete UTF-8 JSON object; otherwise all its fields
    are null. A missing or mistyped field is null without affecting the others. Fields outside the
    schema are skipped, so a narrow schema is cheaper.
    """
    # from_json ignores anything after the first JSON value and cannot distinguish "{}" from
    # malformed input. To detect both, wrap the value in an array followed by a sentinel element.
    # The sentinel holds a hash of the value, so a value that closes the array cannot forge it.
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    checksum = F.xxhash64("msg_value")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    wrapped_schema = ArrayType(StructType([*schema]).add("_seal", "long"))
    elements = F.from_json(wrapped, wrapped_schema, _STRICT_JSON)
    is_complete = (F.size("_elements") == 2) & (
        F.get("_elements", 1)["_seal"] == checksum
    )
    # The parser can silently null a malformed string, so validate the text if any string is null.
    payload = F.get("_elements", 0)
    string_fields = (
        payload[field.name]
        for field in schema
        if isinstance(field.dataType, StringType)
    )
    has_valid_strings = reduce(
        and_, map(F.isnotnull, string_fields), F.lit(True)
    ) | is_full_match(text, _VALID_JSON_STRINGS_PATTERN)
    return (
        messages.withColumn("_elements", evaluate_once(elements))
        .withColumn(
            "_payload", evaluate_once(F.when(is_complete & has_valid_strings, payload))
        )
        .select(
            *messages.columns,
            *map(_extract_json_field, schema),
            F.isnotnull("_payload").alias("readable"),
        )
    )


def may_contain_any(words: Sequence[str]) -> Column:
    """Build a cheap ``msg_value`` prefilter that is false only if no JSON string is in ``words``.

    Apply it before decoding to avoid parsing most messages. Words must be ASCII letters or digits.
    Messages with Unicode escapes near those characters also pass, since they could encode a word.
    """
    if not all(word.isascii() and word.isalnum() for word in words):
        raise ValueError(f"expected ASCII letters and digits, got {words!r}")
    escape_prefixes = sorted(
        {f"\\u{ord(char):04x}"[:-1] for word in words for char in word}
    )
    text = F.col("msg_value").cast("string")
    return reduce(or_, map(text.contains, (*words, *escape_prefixes)))


def _extract_json_field(field: StructField) -> Column:
    value = F.col("_payload")[field.name]
    if isinstance(field.dataType, FractionalType):
        # The parser returns infinity for numbers that overflow the type, so map those to null.
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(field.name)
