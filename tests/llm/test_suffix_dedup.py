import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lossledger.llm import suffix_dedup
from lossledger.llm.suffix_array import Anchors, sliding_argmin
from lossledger.llm.suffix_dedup import remove_repeats
from lossledger.llm.words import Words
from tests.comparing import settings, collect_tuples
from tests.llm.corpus import (
    apply_random_edits,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
    with_edge_case_rows,
    split_words,
)


def reference_suffix_dedup(rows, n):
    """Compute each row's ID, repeated and removed positions, and remaining words from all n-grams."""
    occurrences_by_ngram = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words = split_words(row[1])
        for start in range(len(words) - n + 1):
            occurrences_by_ngram[tuple(words[start : start + n])].append((row, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        matches for matches in occurrences_by_ngram.values() if len(matches) > 1
    ):
        for occurrence_index, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + n))
            removed[row].update(range(start, start + n) if occurrence_index else ())
    return Counter(
        (
            row[0],
            frozenset(repeated[row]),
            frozenset(removed[row]),
            tuple(
                word
                for i, word in enumerate(split_words(row[1]))
                if i not in removed[row]
            ),
        )
        for row in rows
    )


def run_suffix_dedup(docs, **options):
    def expand_spans(spans):
        assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))
        return frozenset(i for span in spans for i in range(span["start"], span["end"]))

    results = Counter()
    for doc_id, n_repeated, n_removed, *spans, text in collect_tuples(
        remove_repeats(docs, **options)
    ):
        repeated, removed = map(expand_spans, spans)
        assert (n_repeated, n_removed) == (len(repeated), len(removed))
        results[doc_id, repeated, removed, tuple(split_words(text))] += 1
    return results


def test_detects_repeated_fifty_word_passages_at_any_position(spark):
    rng = random.Random(1)
    passage = generate_random_words(rng, 120)
    long_doc = generate_random_words(rng, 30_000)
    texts = [
        generate_random_words(rng, 70),
        long_doc,
        generate_random_words(rng, 60),
        apply_random_edits(rng, long_doc, 40),
        passage * 3,
        ["la"] * 300,
    ]
    for length in (49, 50, 51, 75, 120) * 6:
        start = rng.randint(0, 120 - length)
        padding = generate_random_words(
            rng, rng.choice([0, 30])
        ), generate_random_words(rng, rng.choice([0, 30]))
        texts.append([*padding[0], *passage[start : start + length], *padding[1]])
    rows = with_edge_case_rows(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    )
    assert run_suffix_dedup(
        add_clashing_columns(create_docs_df(spark, rows))
    ) == reference_suffix_dedup(rows, 50)


def test_salting_frequent_seeds_preserves_all_matches(spark, monkeypatch):
    # With a two-word vocabulary, the adjacent suffix is rarely the one whose match extends furthest left.
    rng = random.Random(2)
    rows = with_edge_case_rows([" ".join(rng.choices("ab", k=40)) for _ in range(60)])
    rows += [(99, " ".join(generate_random_words(rng, 30)))] * 200
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SALT", 40)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = run_suffix_dedup(
            create_docs_df(spark, rows), min_words=14, seed_words=3
        )
    assert actual == reference_suffix_dedup(rows, 14)


def test_preserves_first_occurrence_and_whitespace_around_removed_spans(spark):
    rows = [
        (2, "x\n\ta b  c\nend\n"),
        (1, "é a b c"),
        (3, None),
        (4, "a b c"),
        (5, " a b "),
    ]
    deduplicated_df = remove_repeats(
        create_docs_df(spark, rows), min_words=3, seed_words=2
    )
    assert dict(collect_tuples(deduplicated_df.select("doc_id", "text"))) == {
        1: "é a b c",
        2: "x\n\tend\n",
        3: None,
        4: "",
        5: " a b ",
    }


def test_anchors_sample_about_five_percent_of_suffixes():
    words = Words.of(
        [" ".join(generate_random_words(random.Random(3), 20_000)).encode()]
    )
    assert len(Anchors.of(words, 50, 10).positions) == pytest.approx(
        20_000 / 21, rel=0.1
    )


@pytest.mark.parametrize("width", [1, 2, 5, 8, 41])
def test_sliding_argmin_returns_leftmost_index_on_ties(width):
    values = np.random.default_rng(1).integers(6, size=200)
    expected = [i + values[i : i + width].argmin() for i in range(201 - width)]
    assert sliding_argmin(values, width).tolist() == expected
