"""Match free-text fates to the four standard fates counted in category headings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    exists,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    when,
)

from lossledger.functions.text import ascii_lower
from lossledger.schema import FATES


def mentions_fate(loss_type: Column, fate: str) -> Column:
    """Check whether the text contains ``fate``, ignoring ASCII case."""
    return loss_type.rlike(f"(?i){fate}")


def fuzzy_match_fates(loss_type: Column) -> Column:
    """Return the fates within edit distance 1 of any word, comma-separated, or null if none."""
    words = regexp_extract_all(ascii_lower(loss_type), lit("[a-z]+"), 0)

    def match_fate(fate: str) -> Column:
        return when(exists(words, lambda word: levenshtein(word, lit(fate)) <= 1), fate)

    return nullif(concat_ws(",", *map(match_fate, FATES)), lit(""))
