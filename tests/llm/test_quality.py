import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, isnull

from lossledger.llm.expressions import text_or_empty
from lossledger.llm.quality import (
    DEFAULT_RULES,
    RuleEstimate,
    Rule,
    drop_low_quality,
    estimate_rules,
    first_failed_rule,
    evaluate_quality,
    order_rules,
    compute_text_metrics,
)
from tests.comparing import collect_multiset, get_query_plan, collect_tuples
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
    with_edge_case_rows,
    split_words,
)

WORDS = generate_random_words(random.Random(1), 120)
CLEAN_TEXT = " ".join(WORDS)

# Each text is constructed to fail the quality rule named by its key.
LOW_QUALITY_TEXTS = {
    "few_words": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:20]),
    "word_lengths": " ".join(word * 5 for word in WORDS),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(f"{word} {10**9 + i}" for i, word in enumerate(WORDS)),
    "symbols": " | ".join(WORDS),
    "duplicate_lines": "\nread on\n".join(" ".join(WORDS[i::4]) for i in range(4))
    + "\nread on",
}


def reference_quality_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "\n", " ", "#", "ab\r\n", "\U0001f600 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(300)]
    rows = with_edge_case_rows(
        [*texts, "a " * 5, "a " * 6, " ".join(generate_random_words(rng, 30_000) * 2)]
    )
    metrics_df = create_docs_df(spark, rows).select(
        "doc_id", compute_text_metrics(text_or_empty()).alias("all")
    )
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert collect_multiset(metrics_df.select("doc_id", "all.*")) == expected


def test_each_rule_rejects_matching_text_without_python_udfs_or_shuffle(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None, ""]
    quality_df = evaluate_quality(
        add_clashing_columns(create_docs_df(spark, list(enumerate(texts))))
    )
    reasons = [*LOW_QUALITY_TEXTS, None, "few_words", "few_words"]
    assert sorted(collect_tuples(quality_df)) == [
        (i, reason, reason is None) for i, reason in enumerate(reasons)
    ]
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in DEFAULT_RULES}
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_query_plan(quality_df, "simple")
    )


def test_filter_preserves_clean_rows(spark):
    rows = with_edge_case_rows([CLEAN_TEXT, LOW_QUALITY_TEXTS["symbols"], CLEAN_TEXT])
    filtered_df = drop_low_quality(add_clashing_columns(create_docs_df(spark, rows)))
    assert collect_multiset(filtered_df) == Counter(
        (*row, *CLASHING_COLUMNS) for row in rows if row[1] == CLEAN_TEXT
    )


def test_rules_short_circuit_after_first_failure(spark):
    empty_rule = Rule("empty", lambda text: text == "")
    raising_rule = Rule("fragile", lambda text: assert_true(text != "").isNotNull())
    docs = create_docs_df(spark, [(1, ""), (2, "a")])
    assert collect_multiset(
        docs.select(first_failed_rule([empty_rule, raising_rule]))
    ) == {("empty",): 1, (None,): 1}


def test_rules_are_ordered_by_rejection_rate_per_cost():
    rule_stats = {
        "slow": (0.9, 9.0),
        "idle": (0.0, 2.0),
        "keen": (0.2, 0.1),
        "free": (0.0, 0.0),
    }
    estimates = [
        RuleEstimate(Rule(name, isnull), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(estimates)] == [
        "keen",
        "slow",
        "free",
        "idle",
    ]


def test_selectivity_is_estimated_from_a_sample(spark):
    docs = create_docs_df(spark, [(i, "a" * (i % 4)) for i in range(4000)])
    (estimate,) = estimate_rules(
        docs, [Rule("empty", lambda text: text == "")], sample_size=500
    )
    assert 0.17 < estimate.rejected_share < 0.33
