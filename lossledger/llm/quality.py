"""Heuristic quality rules, applied as a cascade that short-circuits at the first failed rule.

Each rule is timed on a small sample, and the rules are ordered by rejection rate per second of
runtime. The order affects only the cost: a text is kept if and only if it passes every rule. All
rules run as built-in expressions in a single pass, without a shuffle.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lossledger.llm.expressions import WORD_PATTERN, bind, matches, text_or_empty, total
from lossledger.scratch import materialise

log = logging.getLogger(__name__)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Sample timings below this are too noisy to distinguish between rules.
MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes a non-null text and returns true if it fails the rule."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime, measured on the sample."""

    rule: Rule
    rejected_share: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.seconds, MIN_SECONDS)


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    return bind(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words in a bound array covered by repeated 5-grams, including first occurrences."""
    n_windows = size(words) - (WINDOW_WORDS - 1)
    window_hashes = transform(
        sequence(lit(1), n_windows), lambda i: xxhash64(F.slice(words, i, WINDOW_WORDS))
    )

    def count_covered(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            bind(_repeated_positions(hashes), _count_covered_words)
        )

    return when(n_windows > 1, bind(window_hashes, count_covered)).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct counting words, word characters, symbols, duplicate lines and repeated words."""

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": _count_characters(words),
            "n_symbols": _count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return bind(matches(text, WORD_PATTERN), build_metrics)


def is_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("bigint")


def _make_word_predicate(
    predicate: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: bind(matches(text, WORD_PATTERN), predicate)


def _has_abnormal_word_length(words: Column) -> Column:
    return bind(
        try_divide(_count_characters(words), size(words)),
        lambda mean: ~mean.between(2, 15),
    )


def _has_many_consecutive_repeats(words: Column) -> Column:
    consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
    return size(consecutive_repeats) > 0.3 * size(words)


def _has_excessive_uppercase(text: Column) -> Column:
    return _count_characters(matches(text, r"\p{Lu}+")) > 0.3 * length(text)


def _lacks_letters(text: Column) -> Column:
    return _count_characters(matches(text, r"[^\s\p{L}\p{M}]+")) > 0.5 * length(text)


def _has_many_symbols(text: Column) -> Column:
    return bind(
        _count_matches(text, SYMBOL_PATTERN),
        lambda n: (n > 0) & (n > 0.1 * _count_matches(text, WORD_PATTERN)),
    )


def _has_many_duplicate_lines(text: Column) -> Column:
    return bind(
        count_duplicate_lines(text),
        lambda n: (n > 1) & (n > 0.3 * size(_non_blank_lines(text))),
    )


BASE_RULES = (
    Rule("few_words", _make_word_predicate(lambda words: is_short(size(words)))),
    Rule(
        "repeated_passages",
        _make_word_predicate(
            lambda words: is_repetitive(count_repeated_words(words), size(words))
        ),
    ),
)
STYLE_RULES = (
    Rule("word_lengths", _make_word_predicate(_has_abnormal_word_length)),
    Rule("stutter", _make_word_predicate(_has_many_consecutive_repeats)),
    Rule("capitals", _has_excessive_uppercase),
    Rule("few_letters", _lacks_letters),
    Rule("symbols", _has_many_symbols),
    Rule("duplicate_lines", _has_many_duplicate_lines),
)
DEFAULT_RULES = BASE_RULES + STYLE_RULES


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> list[RuleEstimate]:
    """Profile each rule separately on at most ``sample_size`` texts sampled from the whole table."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sampled_texts = (
        docs.select(text_or_empty().alias("text"))
        .sample(fraction, seed=1)
        .limit(sample_size)
    )
    sample = materialise(sampled_texts, "rule_sample")

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        query = sample.agg(avg(predicate.cast("int")))
        start = time.perf_counter()
        return query.first()[0] or 0.0, time.perf_counter() - start

    overhead = min(profile_predicate(col("text") == "")[1] for _ in range(2))
    results = [(rule, *profile_predicate(rule.rejects(col("text")))) for rule in rules]
    return [
        RuleEstimate(rule, rejection_rate, seconds - overhead)
        for rule, rejection_rate, seconds in results
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection per cost; ties (e.g. no rejections) go cheapest first."""
    ranked = sorted(
        estimates, key=lambda estimate: (-estimate.rejection_per_cost, estimate.seconds)
    )
    return [estimate.rule for estimate in ranked]


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row's text fails, or null. Later rules are not evaluated."""
    failures = [when(rule.rejects(text_or_empty()), rule.name) for rule in rules]
    return coalesce(*failures, lit(None).cast("string"))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 1000
) -> Column:
    """Return :func:`first_failed_rule` with the rule order optimised for ``docs``.

    The order depends on timings, so a text that fails several rules may report any one of them.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_size))
    log.info("order of quality rules: %s", [rule.name for rule in ordered_rules])
    return first_failed_rule(ordered_rules)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each row independently and return ``doc_id``, ``rejected_by`` and ``kept``.

    The default rules reject null and empty texts for having too few words.
    """
    evaluated = docs.select("doc_id", plan_cascade(docs, rules).alias("rejected_by"))
    return evaluated.withColumn("kept", isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule."""
    return docs.where(plan_cascade(docs, rules).isNull())


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _repeated_positions(hashes: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""
    sorted_by_hash = sort_array(
        transform(hashes, lambda h, i: struct(h.alias("h"), i.alias("at")))
    )

    def find_duplicates(rows: Column) -> Column:
        return F.filter(
            rows,
            lambda row, i: (row.h == get(rows, i - 1).h)
            | (row.h == get(rows, i + 1).h),
        )

    return sort_array(bind(sorted_by_hash, find_duplicates)["at"])


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by windows starting at the sorted ``places``, counting overlaps once."""
    window_size = lit(WINDOW_WORDS)
    return total(
        transform(
            places, lambda start, i: least(get(places, i + 1) - start, window_size)
        )
    )
