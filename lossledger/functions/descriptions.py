"""Read free-text loss descriptions such as ``(4, 5 and 6, 'Osprey', damaged and captured)``.

A description is first *marked*, which supplies the commas that editors leave out. The loss
numbers and the fate are both read from the marked text. Most descriptions are *plain*, nothing
but numbers and a lower-case fate, and skip the costlier patterns.

``legacy`` reproduces a fault of older loads, which wrote ``1,`` in place of a number that lacked
its comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    transform,
    trim,
    when,
)

from lossledger.functions.text import NUMBER_PATTERN
from lossledger.schema import FATES

# Description syntax: a number of up to four digits that is missing its comma, the separator
# between numbers, and a quoted vessel or unit name.
NUMBER_BEFORE_WHITESPACE = r"(?<!\w)\d{1,4}(?=\s)"
SEPARATOR = ",|and"
QUOTED_NAME = "'([^']*)'"

# The next token in a description's leading number list: a number or range that must be followed
# by a separator, the end of the text, or a fate with no preceding comma.
LEADING_RANGE = (
    rf"\G(?:\s|&|{SEPARATOR})*+(\d++(?:\s*+-\s*+\d++)?+)"
    rf"(?=\s*+(?:&|{SEPARATOR}|\z)|\s++(?:{'|'.join(FATES)}))"
)

# A wider range is more likely a date such as ``03-2024``, and is reported for manual review.
MAX_PLAUSIBLE_RANGE = 1000


def extract_loss_numbers(description: Column, legacy: bool = False) -> Column:
    """Extract loss numbers as an int array, keeping duplicates. Null input gives an empty array."""
    pattern = rf"(?:\A|{SEPARATOR}){NUMBER_PATTERN}(?={SEPARATOR}|\z)"
    tokens = regexp_extract_all(
        _normalize_description(description, legacy), lit(pattern), 1
    )
    # array_join skips the nulls left by int overflow; array_compact would disable codegen.
    valid_numbers = coalesce(array_join(tokens.try_cast("array<int>"), ","), lit(""))
    text = when(is_simple_description(description, legacy), description).otherwise(
        valid_numbers
    )
    return regexp_extract_all(text, lit(r"-?\d++"), 0).cast("array<int>")


def loss_type(description: Column, legacy: bool = False) -> Column:
    """Extract the fate: the normalized text after the last comma, with quoted names removed."""
    simple_fate = replace(substring_index(description, ", ", -1), lit(")"))
    parsed_fate = regexp_replace(
        _normalize_description(description, legacy), rf"(?s)\A.*,\s*|{QUOTED_NAME}", ""
    )
    return when(is_simple_description(description, legacy), simple_fate).otherwise(
        parsed_fate
    )


def extract_missed_numbers(
    description: Column, max_range: int = MAX_PLAUSIBLE_RANGE
) -> Column:
    """Extract the distinct numbers found only in ranges like ``3-5`` or lists like ``3 & 4``.

    Only the leading number list is parsed, not quoted names or trailing notes. Tokens with an
    error reported by :func:`find_range_errors` are skipped.
    """
    valid_ranges = F.filter(
        _extract_leading_ranges(description),
        lambda token: _range_error(token, max_range).isNull(),
    )
    numbers = flatten(
        transform(valid_ranges, lambda token: sequence(*_range_bounds(token)))
    )
    return array_except(numbers, extract_loss_numbers(description))


def find_range_errors(
    description: Column, max_range: int = MAX_PLAUSIBLE_RANGE
) -> Column:
    """Return the distinct errors in the leading number list: overflow, descending or too_wide."""
    errors = transform(
        _extract_leading_ranges(description),
        lambda token: _range_error(token, max_range),
    )
    return array_distinct(array_compact(errors))


def quoted_names(description: Column) -> Column:
    """Extract single-quoted names, pairing quotes from left to right."""
    return regexp_extract_all(description, lit(QUOTED_NAME), 1)


def is_simple_description(description: Column, legacy: bool = False) -> Column:
    """Match text like ``(4, 5 and 6, captured)``; ``legacy`` excludes ``and`` due to its bug."""
    separator = ", " if legacy else ", | and "
    return description.rlike(
        rf"\A\(\d{{1,9}}+(?:(?:{separator})\d{{1,9}}+)*+, [a-z][a-z ]*+\)\z"
    )


def _extract_leading_ranges(description: Column) -> Column:
    stripped = regexp_replace(description, f"{QUOTED_NAME}|[()]", "")
    return regexp_extract_all(stripped, lit(LEADING_RANGE), 1)


def _range_bounds(token: Column) -> list[Column]:
    return [
        regexp_extract(token, pattern, 0).try_cast("int")
        for pattern in (r"\A\d+", r"\d+\z")
    ]


def _range_error(token: Column, max_range: int) -> Column:
    low, high = _range_bounds(token)
    return (
        when(low.isNull() | high.isNull(), "overflow")
        .when(low > high, "descending")
        .when(high - low >= max_range, "too_wide")
    )


def _normalize_description(description: Column, legacy: bool) -> Column:
    """Strip parentheses and add a comma after short numbers: ``(12 sunk)`` becomes ``12, sunk``."""
    stripped = replace(replace(trim(description), lit("(")), lit(")"))
    return regexp_replace(stripped, NUMBER_BEFORE_WHITESPACE, "1," if legacy else "$0,")
