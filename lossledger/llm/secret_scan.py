"""Detect credentials in text using known patterns and randomness tests.

Every long run of one encoding's characters is a candidate for the tests in
:mod:`~lossledger.llm.randomness`, as is every long subtoken between its separators, such as a path
segment. A candidate is reported if it passes the randomness tests and its p-value for ordinary
text, which falls with length, is significant after false discovery rate control across the
document's candidates. The scan uses only built-in expressions, in one pass and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lossledger.llm.expressions import bind, matches, running_totals, text_or_empty
from lossledger.llm.randomness import benjamini_hochberg_cutoff, run_randomness_tests

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# A separator may be part of a key or delimit it, so a run is split on "-_", on "+/", and on all four.
SUBTOKEN_PATTERNS = ("[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}", "[A-Za-z0-9]{20,}")

# The fraction of truly random strings that the tests may misclassify as biased.
FALSE_NEGATIVE_RATE = 0.001


def secret_spans(text: Column, false_discovery_rate: float = 0.05) -> Column:
    """Return an array of (``start``, ``end``, ``kind``), sorted by start and then ``KINDS`` order.

    Offsets count code points from 0, and ends are exclusive. An assignment's span includes its
    keyword. Spans of different kinds may overlap, but no ``random`` span lies inside another span.
    """
    assignments = F.filter(
        _locate_matches(text, ASSIGNMENT_PATTERN),
        lambda m: length(regexp_extract(m.token, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    pattern_spans = concat(
        _to_spans(assignments, "assign"),
        _to_spans(_locate_matches(text, ACCESS_KEY_PATTERN), "access"),
        _to_spans(_locate_matches(text, HEX_PATTERN), "hex"),
    )
    random_spans = _to_spans(
        _filter_random_tokens(_candidates(text), false_discovery_rate), "random"
    )
    merged = bind(sort_array(random_spans), _merge_spans)
    spans = bind(sort_array(concat(pattern_spans, merged)), _drop_covered_random_spans)
    return transform(
        spans,
        lambda span: struct(
            span.start.alias("start"),
            span.end.alias("end"),
            lit(list(KINDS))[span.kind].alias("kind"),
        ),
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`secret_spans` as ``spans``, empty for a null text."""
    return docs.select(
        "doc_id", secret_spans(text_or_empty(), false_discovery_rate).alias("spans")
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return (``token``, ``end``) per match. Ends are cumulative sums of gap and match lengths."""

    def locate(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        lengths = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        ends = when(size(tokens) > 0, bind(lengths, running_totals)).otherwise(array())
        return zip_with(
            tokens, ends, lambda t, end: struct(t.alias("token"), end.alias("end"))
        )

    return bind(matches(text, pattern), locate)


def _candidates(text: Column) -> Column:
    """Return (``token``, ``end``) for each run matching an encoding and every run's subtokens."""

    def extract_subtokens(run: Column) -> Column:
        subtokens = array_distinct(
            concat(
                *(_locate_matches(run.token, pattern) for pattern in SUBTOKEN_PATTERNS)
            )
        )
        return bind(
            run.end - length(run.token),
            lambda start: transform(
                subtokens, lambda m: m.withField("end", start + m.end)
            ),
        )

    return flatten(
        transform(_locate_matches(text, CANDIDATE_PATTERN), extract_subtokens)
    )


def _to_spans(located_matches: Column, kind: str) -> Column:
    return transform(
        located_matches,
        lambda m: struct(
            (m.end - length(m.token)).alias("start"),
            lit(KINDS.index(kind)).alias("kind"),
            m.end.alias("end"),
        ),
    )


def _filter_random_tokens(candidates: Column, rate: float) -> Column:
    def apply_thresholds(scored: Column) -> Column:
        return bind(
            benjamini_hochberg_cutoff(scored["tests"]["p_text"], rate),
            lambda cutoff: F.filter(
                scored,
                lambda m: (m.tests.p_text <= cutoff)
                & (m.tests.p_random >= FALSE_NEGATIVE_RATE),
            ),
        )

    scored = transform(
        candidates, lambda m: m.withField("tests", run_randomness_tests(m.token))
    )
    return bind(scored, apply_thresholds)


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap, such as the subtokens of one key."""

    def merge(max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return coalesce(get(spans, i).start >= get(max_ends, i - 1), lit(True))

        first_spans = F.filter(spans, lambda _, i: is_group_start(i))
        ends = F.filter(max_ends, lambda _, i: is_group_start(i + 1))
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    return bind(running_totals(spans["end"], greatest), merge)


def _drop_covered_random_spans(spans: Column) -> Column:
    """Drop each ``random`` span that ends no later than some span before it."""

    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.kind != KINDS.index("random"))
            | (span.end > coalesce(get(max_ends, i - 1), lit(0))),
        )

    return bind(running_totals(spans["end"], greatest), drop_covered)
