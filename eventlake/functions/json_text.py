"""JSON type inference with ``from_json``.

When parsed as strings, the values ``7`` and ``"7"`` are indistinguishable. Inserting a tag after
every opening quote preserves the distinction, while Spark's parser still validates the JSON.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

from eventlake.schemas import STRING, schema_of

STRING_TAG = "s"

# By default, Spark's parser accepts NaN and Infinity, which are not valid JSON.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

# A double- or single-quoted string. Possessive quantifiers avoid stack overflows on long strings.
_STRING_TOKEN = r"""(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""

# One field whose value is a string without escapes, a number or a keyword. Each match is anchored
# to the end of the previous one, so nothing matches past the first field of any other form.
_SIMPLE_FIELD_PATTERN = (
    r'\G([{,] *+"[^"\\]*+" *+: *+)'
    r'(?:(")[^"\\\p{Cntrl}]*+"|(-?[1-9])[0-9]{0,17}+|(0|null|true|false))'
)


def parse_fields_as_strings(json_text: Column, field_names: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of strings, keeping non-string values as JSON text."""
    return from_json(
        json_text, schema_of(**dict.fromkeys(field_names, STRING)), JSON_OPTIONS
    )


def mask_json_values(json_text: Column) -> Column:
    """Empty a JSON object's simple string values and truncate its numbers to one digit.

    Field names, types and errors are preserved, so payloads differing only in values become equal.
    """
    return regexp_replace(json_text, _SIMPLE_FIELD_PATTERN, "$1$2$2$3$4")


def tag_strings(json_text: Column) -> Column:
    """Prefix every string in ``json_text``, including field names, with ``STRING_TAG``."""
    return regexp_replace(json_text, _STRING_TOKEN, f"$1$3{STRING_TAG}$2$4")


def untag(tagged: Column) -> Column:
    """Strip the ``STRING_TAG`` prefix from a tagged field name or string value."""
    return substr(tagged, lit(len(STRING_TAG) + 1))


def json_kind(tagged_value: Column) -> Column:
    """Infer the JSON type of a value that was parsed as a string from tagged JSON."""
    first_char = substring(tagged_value, 1, 1)
    return (
        when(tagged_value.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
