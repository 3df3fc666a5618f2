"""Parse category headings such as ``Field Guns (41, of which destroyed: 30, captured: 11)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from lossledger.functions.text import first_match
from lossledger.schema import FATES


def extract_fate_count(heading: Column, fate: str) -> Column:
    """Extract the count after ``<fate>:``, or 0 if it is missing or overflows."""
    return coalesce(first_match(heading, rf"{fate}:\s*(\d+)").try_cast("int"), lit(0))


def stated_total(heading: Column) -> Column:
    """Extract the first number followed by a comma, or null if it is missing or overflows."""
    return first_match(heading, r"(?<!\d)(\d++),").try_cast("int")


def extract_counters(heading: Column) -> list[Column]:
    """Extract the five counter columns of the summary table."""
    fate_counts = [extract_fate_count(heading, fate).alias(fate) for fate in FATES]
    return [*fate_counts, stated_total(heading).alias("total")]
