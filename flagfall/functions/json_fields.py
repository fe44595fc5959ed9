"""Strict parsing of untrusted JSON.

Spark can read any JSON value into a string field, but then ``41`` is indistinguishable from ``"41"``, and
``null`` from a missing key. The variant type distinguishes them, but rejects duplicate keys at any depth.
The text is therefore *tagged* before parsing: every string, including keys, is prefixed with ``=``, and
every ``null`` is replaced with a sentinel string. The other functions here decode the tagged values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Matches a string literal (possibly unterminated at the end of the input) or a null that is not in key position.
STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|(null)(?!\s*+:)'


def json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` into a struct with one tagged value per top-level key; null unless it is a single JSON object.

    A field is null only if its key is missing. For duplicate keys at any depth, the last value is used.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in an array between two sentinel objects containing its hash. Both sentinels are parsed at
    their expected positions only if the text is exactly one value.

    The result is a generator expression that yields one row per input row, so it must be a top-level
    column of a ``select``. This prevents the optimizer from inlining the parse into every field access.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
    tagged_json = regexp_replace(text, STRING_OR_NULL, '"$2=$1"')
    wrapped_json = concat(
        lit('{"items":['),
        sentinel,
        lit(","),
        tagged_json,
        lit(","),
        sentinel,
        lit("]}"),
    )
    fields_ddl = "".join(f"`={key}`: string, " for key in keys)
    parsed = from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}seal: string>>, flaw string",
        STRICT_JSON_OPTIONS,
    )

    def extract_payload(envelope: Column) -> Column:
        header, payload, trailer = (get(envelope["items"], index) for index in range(3))
        is_object = (
            envelope["flaw"].isNull()
            & (header["seal"] == digest)
            & (trailer["seal"] == digest)
            & payload.isNotNull()
        )
        return when(is_object, struct(*[payload[f"={key}"].alias(key) for key in keys]))

    return explode(transform(array(parsed), extract_payload))


def json_member(value: Column, *path: str) -> Column:
    """Extract the nested tagged value at ``path`` from a tagged value, or null if the path does not exist."""
    for key in path:
        value = from_json(value, f"`={key}` string")[f"={key}"]
    return value


def json_string(value: Column) -> Column:
    """Decode a tagged value as a string, or return null if it is not a JSON string."""
    return when(value.startswith("="), substr(value, lit(2)))


def json_integer(value: Column) -> Column:
    """Decode a tagged value as a bigint; null unless it is a JSON number with no fraction or exponent."""
    return value.try_cast("bigint")
