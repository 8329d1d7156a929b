"""Strict parsers for numbers and JSON. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    lit,
    replace,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    url_decode,
    when,
)

_END_SENTINEL = "end of document"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown does not cause it to be parsed again."""
    return explode(array(value))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects ``NaN``, ``inf`` and ``1d``."""
    is_well_formed = text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z")
    return when(is_well_formed, text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse an optionally signed string of digits as a long."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def percent_decode(text: Column) -> Column:
    """Decode the percent escapes in a path segment, preserving plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def parse_strict_json(text: Column | str) -> Column:
    """Parse text as a variant, requiring exactly one complete JSON value.

    Spark's parser stops after the first value. Parsing the text as the first of two array
    elements makes it reject trailing content as well.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    parsed = array(wrapped.try_cast("array<variant>"))

    def is_single_value(elements: Column) -> Column:
        return (size(elements) == 2) & (
            get(elements, 1).try_cast("string") == _END_SENTINEL
        )

    return get(get(F.filter(parsed, is_single_value), 0), 0)


def json_array(value: Column, path: str) -> Column:
    """Extract the array at ``path``, returning null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def json_text(value: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string."""
    return try_variant_get(value, path, "string")


def json_number(value: Column, path: str) -> Column:
    """Extract the JSON number at ``path`` as a double. Numeric strings and booleans yield null."""
    return to_json(try_variant_get(value, path, "variant")).try_cast("double")
