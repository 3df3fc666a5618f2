"""Tests for secret scanning. All credentials are synthetic; most come from a seeded generator."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lossledger.llm.randomness import (
    ENCODINGS,
    benjamini_hochberg_cutoff,
    run_randomness_tests,
)
from lossledger.llm.secret_scan import find_secrets
from tests.comparing import get_query_plan, collect_tuples
from tests.llm.corpus import (
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
    with_edge_case_rows,
)

KEYWORD = "(?ai)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = {
    "assign": (KEYWORD + r"""["']? *[:=] *["']?([\w+/.=-]+)""", 12),
    "access": (r"()(AKIA[A-Z0-9]+)", 18),
    "hex": (r"()([0-9a-f]+)", 16),
}
NON_SECRET_STRINGS = (
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndNamespace",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "com/articles/2024/how-to-bake-sourdough-bread",
    "usr/local/lib/python3/site-packages",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "-" * 60,
    "aB3" * 20,
)


def reference_pattern_matches(text):
    matches = [
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(matches))


def collect_secret_spans(spark, texts):
    spans_by_doc = dict(
        collect_tuples(find_secrets(create_docs_df(spark, list(enumerate(texts)))))
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[i]] for i in range(len(texts))
    ]


def test_locates_known_patterns_by_code_point_without_python_udfs_or_shuffle(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "'",
        " = ",
        ":",
        " ",
        "\U0001f600",
        "é\n",
    ]
    fragments += ["AKIA", "QWERTY7", "00ff00ff", "a.b-c/", 'secret="']
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(400)]
    rows = with_edge_case_rows([*texts, "0123456789abcdef é " * 20_000])
    findings_df = find_secrets(add_clashing_columns(create_docs_df(spark, rows)))
    pattern_matches = Counter(
        (
            doc_id,
            tuple(tuple(span.values()) for span in spans if span["kind"] != "random"),
        )
        for doc_id, spans in collect_tuples(findings_df)
    )
    assert pattern_matches == Counter(
        (doc_id, reference_pattern_matches(text)) for doc_id, text in rows
    )
    assert {span[2] for _, spans in pattern_matches for span in spans} == set(
        SECRET_PATTERNS
    )
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_query_plan(findings_df, "simple")
    )


def test_detects_standalone_random_keys_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(e.alphabet, k=40)) for e in ENCODINGS for _ in range(100)
    ]
    spans_by_doc = collect_secret_spans(
        spark, [f"née {key}, and so on" for key in keys]
    )
    hits = [any(span[:2] == (4, 44) for span in spans) for spans in spans_by_doc]
    assert (
        min(sum(hits[offset : offset + 100]) for offset in range(0, len(hits), 100))
        >= 95
    )


@pytest.mark.parametrize("separators", ["", "+/", "-_"])
def test_reports_key_in_path_as_single_complete_span(spark, separators):
    # The URLs and keys are synthetic.
    rng = random.Random(6)
    symbols = string.ascii_letters + string.digits + separators
    prefix = "née example.com/my-app/"
    texts = [
        prefix + "".join(rng.choices(symbols, k=40)) + "/get_it" for _ in range(100)
    ]
    hits = [
        len(spans) == 1
        and spans[0][0] <= len(prefix)
        and spans[0][1] >= len(prefix) + 40
        for spans in collect_secret_spans(spark, texts)
    ]
    assert sum(hits) >= 95


def test_detects_key_in_long_path(spark):
    # The paths and key are synthetic.
    key = "".join(random.Random(7).choices(string.ascii_letters + string.digits, k=40))
    texts = [
        f"{folder * 10}{key}/{folder * 10}" for folder in ("settings/", "my-notes/")
    ]
    assert all(
        any(start <= 90 and end >= 130 for start, end, _ in spans)
        for spans in collect_secret_spans(spark, texts)
    )


@pytest.mark.parametrize(
    "symbols",
    [string.ascii_uppercase, *(string.ascii_letters + s for s in ("", "+/", "-_"))],
)
def test_detects_keys_without_digits(spark, symbols):
    # The keys are synthetic.
    rng = random.Random(8)
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(100)]
    assert collect_secret_spans(spark, keys).count([(0, 40, "random")]) >= 95


def test_ignores_words_identifiers_and_non_random_sequences(spark):
    rng = random.Random(3)
    compound_words = [
        "".join(generate_random_words(rng, 6, "abdeghiklmnoprstu")) for _ in range(300)
    ]
    assert not any(collect_secret_spans(spark, [*NON_SECRET_STRINGS, *compound_words]))


def test_key_inside_pattern_match_is_not_reported_twice(spark):
    key = "".join(random.Random(4).choices(ENCODINGS[-3].alphabet, k=40))
    assert collect_secret_spans(spark, [f"token={key} {key}"]) == [
        [(0, 46, "assign"), (47, 87, "random")]
    ]


def test_only_long_keys_remain_significant_among_many_candidates(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(ENCODINGS[-3].alphabet, k=n))
        for n in (20, 64)
        for _ in range(20)
    ]
    noise = " ".join(NON_SECRET_STRINGS * 30)
    spans_without_noise, spans_with_noise = (
        collect_secret_spans(spark, [f"{key} {suffix}" for key in keys])
        for suffix in ("", noise)
    )
    assert (
        sum(map(len, spans_with_noise[:20]))
        < 8
        < sum(map(len, spans_without_noise[:20]))
    )
    assert sum(map(len, spans_with_noise[20:])) >= 19


def test_randomness_statistics_for_sequential_hex_match_known_values(spark):
    (stats,) = (
        spark.range(1).select(run_randomness_tests(lit("0123456789abcdef"))).first()
    )
    # Each chi-squared bin has two symbols, and 1 of the 15 adjacent pairs crosses the alphabet midpoint.
    assert (stats.encoding, stats.chi_squared) == ("hex", 0)
    assert stats.runs_z == pytest.approx((1 - 7.5) / (15 / 4) ** 0.5)
    assert stats.serial_z == pytest.approx(276.25 / 21.25 / 15**0.5)
    assert stats.p_random == pytest.approx(0.0073, abs=0.001)


def test_benjamini_hochberg_steps_up_past_p_value_above_its_threshold(spark):
    cutoffs = [
        benjamini_hochberg_cutoff(lit(p), 0.1)
        for p in ([0.9, 0.04, 0.07, 0.045], [0.06, 0.2])
    ]
    assert tuple(spark.range(1).select(*cutoffs).first()) == (0.07, None)
