"""Strict parsing of external text input.

Spark's built-in parsers are too permissive for database writes: `from_json` ignores trailing
content after the object, and casts accept padding, exponents and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
_JSON_STRING_OBJECT = (
    rf"{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}"
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted input format for each data type.
_TYPE_PATTERNS = {
    ShortType: r"-?[0-9]+",
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
    BooleanType: r"true|false",
    DateType: _DATE,
    TimestampNTZType: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def text_object(text: Column) -> Column:
    """Parse a JSON object of string or null values into a map. Any other input yields null."""
    return F.when(
        is_full_match(text, _JSON_STRING_OBJECT),
        F.from_json(text, "map<string,string>"),
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type)
    )


def cast_or_fail(col_name: str, data_type: DataType) -> Column:
    """Cast a column, failing the job if a value cannot be converted, regardless of ANSI mode."""
    error_message = F.concat(
        F.lit(f"{col_name} cannot hold "), F.col(col_name).cast("string")
    )
    converted = F.coalesce(
        F.col(col_name).try_cast(data_type), F.raise_error(error_message)
    )
    return F.when(F.isnotnull(col_name), converted)
