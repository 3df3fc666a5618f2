"""Split a CSV line into cells.

``from_csv`` needs the column count up front and hides both extra cells and unclosed quotes.
Input schemas vary from file to file, and the quarantine checks must detect both errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

# An opening quote and the text up to the closing one. Both \" and "" are escaped quotes.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"\\]++|\\["\\]?+|"")*+'

# Match the contents of a quoted cell without escapes (the common case), or any other cell verbatim.
_SIMPLE_QUOTED_PATTERN = r'(?<=")[^"\\]*+(?="(?:,|\z))'
_RAW_CELL_PATTERN = rf"(?<=,)(?:{_QUOTED_PREFIX_PATTERN})?+[^,]*+"


def split_raw_cells(line: Column) -> Column:
    """Split a line into raw cells for :func:`cell_value`, including empty and trailing cells.

    Only cells with escapes or malformed quotes keep their quoting, so few need a second regex pass.
    """
    cell_pattern = f',"?({_SIMPLE_QUOTED_PATTERN}|{_RAW_CELL_PATTERN})'
    return regexp_extract_all(concat(lit(","), line), lit(cell_pattern), 1)


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty."""
    unquoted = regexp_replace(substr(cell, lit(2)), r'\\(["\\])|"("?)', "$1$2")
    return (
        when(cell.isin("", '"', '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def has_unclosed_quote(cell: Column) -> Column:
    """Check whether a raw cell has an opening quote but no closing quote."""
    return cell.rlike(rf"\A{_QUOTED_PREFIX_PATTERN}\z")
