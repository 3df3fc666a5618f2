"""Statistical tests of whether a string was drawn at random from its alphabet, as expressions.

Three tests run on the symbols' alphabet indices: a chi-squared test of uniformity, a runs test on
the alphabet's halves, and a lag-1 serial correlation test. For a random string, the chi-squared
statistic plus the two squared z-scores follows a chi-squared distribution. For ordinary text, whose
bias accumulates with every symbol, it follows a noncentral one whose noncentrality grows with
length. So a short string can look random, but only a long one can be ruled out as text.
"""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    cbrt,
    coalesce,
    exp,
    floor,
    instr,
    lit,
    sequence,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from lossledger.llm.expressions import bind, total


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str


_LOWER = string.digits + string.ascii_lowercase
_UPPER = string.digits + string.ascii_uppercase
_MIXED_CASE = _UPPER + string.ascii_lowercase

# Letters are ordered by English frequency, so that words and names concentrate in the first cells.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"

# A string is assigned the first encoding whose alphabet contains all its symbols.
ENCODINGS = (
    Encoding("hex", _LOWER[:16]),
    Encoding("hex", _UPPER[:16]),
    Encoding("letters", _LETTERS_BY_FREQUENCY.upper()),
    Encoding("letters", _LETTERS_BY_FREQUENCY + _LETTERS_BY_FREQUENCY.upper()),
    Encoding("base32", "234567" + string.ascii_uppercase),
    Encoding("base36", _LOWER),
    Encoding("base36", _UPPER),
    Encoding("base62", _MIXED_CASE),
    Encoding("base64", "+/" + _MIXED_CASE),
    Encoding("base64url", "-_" + _MIXED_CASE),
)

# The alphabet is binned into this many cells, so that even short strings have a few symbols in each.
N_CELLS = 8
DEGREES_OF_FREEDOM = (N_CELLS - 1) + 2

# Assumed per-symbol contribution of words and identifiers to the combined statistic.
TEXT_BIAS_PER_SYMBOL = 1.0


def run_randomness_tests(token: Column) -> Column:
    """Test a bound string of two or more symbols for randomness; null if no encoding matches.

    Returns a struct with the ``encoding``, the statistics ``chi_squared``, ``runs_z`` and
    ``serial_z``, and two p-values: ``p_random``, the probability that a random string looks at
    least this biased, and ``p_text``, that text of this length looks at least this random.
    """

    def run_tests(encoding: Column) -> Column:
        values = transform(split(token, ""), lambda s: instr(encoding.alphabet, s) - 1)
        size = F.length(encoding.alphabet)
        statistics = bind(
            values,
            lambda bound: struct(
                encoding["name"].alias("encoding"),
                _chi_squared(bound, size).alias("chi_squared"),
                _runs_z(bound, size).alias("runs_z"),
                _serial_z(bound, size).alias("serial_z"),
            ),
        )
        results = bind(statistics, lambda bound: _with_p_values(bound, F.length(token)))
        return when(encoding.isNotNull(), results)

    return bind(_infer_encoding(token), run_tests)


def benjamini_hochberg_cutoff(p_values: Column, rate: float) -> Column:
    """Return the largest p-value that is significant under Benjamini-Hochberg; null if none is."""

    def largest_significant(sorted_p_values: Column) -> Column:
        step = rate / F.size(sorted_p_values)
        return array_max(F.filter(sorted_p_values, lambda p, i: p <= step * (i + 1)))

    return bind(sort_array(array_compact(p_values)), largest_significant)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        fields = (lit(value).alias(name) for name, value in asdict(encoding).items())
        return when(token.rlike(f"^[{encoding.alphabet}]+$"), struct(*fields))

    return coalesce(*map(match_encoding, ENCODINGS))


def _chi_squared(values: Column, size: Column) -> Column:
    def term(cell: Column) -> Column:
        start = floor(cell * size / N_CELLS)
        end = floor((cell + 1) * size / N_CELLS)
        observed = F.size(
            F.filter(values, lambda value: (value >= start) & (value < end))
        )
        expected = F.size(values) * (end - start) / size
        return F.pow(observed - expected, 2) / expected

    return total(transform(sequence(lit(0), lit(N_CELLS - 1)), term), "double")


def _runs_z(values: Column, size: Column) -> Column:
    """Return the runs test z-score. A random string switches alphabet halves half the time."""
    return -_autocorrelation_z(
        transform(values, lambda value: signum(2 * value + 1 - size))
    )


def _serial_z(values: Column, size: Column) -> Column:
    mean = (size - 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return _autocorrelation_z(transform(values, lambda value: (value - mean) / stddev))


def _autocorrelation_z(scores: Column) -> Column:
    """Return the lag-1 autocorrelation z-score.

    It is standard normal if ``scores`` are independent with mean 0 and variance 1.
    """

    def statistic(bound: Column) -> Column:
        n_pairs = F.size(bound) - 1
        products = transform(
            F.slice(bound, 2, n_pairs), lambda score, i: score * bound[i]
        )
        return total(products, "double") / sqrt(n_pairs)

    return bind(scores, statistic)


def _with_p_values(statistics: Column, length: Column) -> Column:
    combined = (
        statistics.chi_squared
        + F.pow(statistics.runs_z, 2)
        + F.pow(statistics.serial_z, 2)
    )
    p_random = _normal_cdf(-_chi_squared_z(combined, lit(0.0)))
    p_text = _normal_cdf(_chi_squared_z(combined, TEXT_BIAS_PER_SYMBOL * length))
    return statistics.withField("p_random", p_random).withField("p_text", p_text)


def _chi_squared_z(value: Column, noncentrality: Column) -> Column:
    """Approximate a chi-squared value's z-score from its cube root (Wilson-Hilferty, Abdel-Aty)."""
    mean = DEGREES_OF_FREEDOM + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean * mean)
    return (cbrt(value / mean) - (1 - variance)) / sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with the logistic fit of Bowling et al. (2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))
