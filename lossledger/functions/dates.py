"""Date helpers. A snapshot's ``as_of`` is a string from a file name and may be an invalid date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    replace,
    unix_seconds,
    weekday,
    when,
)

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
SECONDS_PER_DAY = 24 * 60 * 60


def parse_strict_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input such as ``2024-02-30``."""
    return when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def date_sort_key(text: Column) -> Column:
    """Encode ``2024-02-30`` as 20240230 to sort faster in the same order; other formats give -1."""
    digits = when(text.rlike(rf"\A{DATE_PATTERN}\z"), replace(text, lit("-")))
    return coalesce(digits.cast("int"), lit(-1))
