"""Text and number helpers. Only ASCII digits, letters and whitespace are recognized."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    translate,
    trim,
    url_decode,
)

# An optionally signed integer (group 1) with an optional fractional part and surrounding whitespace.
NUMBER_PATTERN = r"\s*+([+-]?\d++)(?:\.\d*+)?\s*+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only; ``lower`` would also convert a Kelvin sign to ``k``."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match of ``pattern``, or null if it is missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def try_parse_int(text: Column, sql_type: str = "int") -> Column:
    """Parse ``' 007 '`` as 7 and ``'-1.9'`` as -1, returning null on invalid input or overflow."""
    return first_match(text, rf"\A{NUMBER_PATTERN}\z").try_cast(sql_type)


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a file URI, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
