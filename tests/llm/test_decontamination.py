import random
from collections import Counter

import numpy as np
import pytest

from lossledger.llm import decontamination
from lossledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    window_size,
)
from lossledger.llm.simhash import HammingIndex, WindowFingerprints
from tests.comparing import collect_multiset, collect_tuples
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    apply_random_edits,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
    with_edge_case_rows,
)


def create_benchmark_df(spark, texts):
    return create_docs_df(spark, list(enumerate(texts)), id_name="item_id")


def leaks(spark, texts, items, config=MatchConfig()):
    """Return the matching benchmark item IDs and the similarity score for each text."""
    docs = create_docs_df(spark, list(enumerate(texts)))
    results = sorted(
        collect_tuples(
            find_contamination(docs, create_benchmark_df(spark, items), config)
        )
    )
    assert all(contaminated == bool(ids) for _, contaminated, ids, _ in results)
    return [row[2:] for row in results]


def max_window_similarity(words, item):
    def compute_shingle_weights(tokens):
        shingles = Counter(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))
        return Counter({s: n * len("".join(s).encode()) for s, n in shingles.items()})

    item_weights = compute_shingle_weights(item)
    windows = (
        compute_shingle_weights(words[max(i, 0) : i + len(item)])
        for i in range(-len(item), len(words))
    )
    return max(
        2 * (item_weights & window).total() / (item_weights.total() + window.total())
        for window in windows
    )


def test_detects_copies_at_any_length_position_and_shard(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_SHARD", 30)
    rng = random.Random(1)
    items = [generate_random_words(rng, n) for n in (*range(5, 70), 300, 1500)]
    texts = [
        " ".join(
            [
                *generate_random_words(rng, rng.choice([0, 1, 900])),
                *item,
                *generate_random_words(rng, rng.choice([0, 40])),
            ]
        )
        for item in items
    ]
    texts[30] = "“" + texts[30].upper().replace(" ", "”,\n«") + "»"
    actual = leaks(
        spark,
        [*texts, " ".join(generate_random_words(rng, 200_000))],
        map(" ".join, items),
    )
    assert actual == [*(([i], 1.0) for i in range(len(items))), ([], 0.0)]


def test_detects_edited_copies_without_false_positives(spark):
    rng = random.Random(2)
    items = [generate_random_words(rng, rng.randint(40, 90)) for _ in range(200)]
    texts = [
        generate_random_words(rng, 9)
        + apply_random_edits(rng, item, rng.randint(1, 6))
        + generate_random_words(rng, 9)
        for item in items
    ]
    reference_scores = [
        max_window_similarity(words, item) for words, item in zip(texts, items)
    ]
    scores = [
        score for _, score in leaks(spark, map(" ".join, texts), map(" ".join, items))
    ]

    assert all(
        not score or 0.75 <= score <= ref_score + 1e-9
        for score, ref_score in zip(scores, reference_scores)
    )
    for threshold, min_recall in ((0.85, 0.95), (0.75, 0.85)):
        assert (
            np.mean(
                [
                    score > 0
                    for score, ref_score in zip(scores, reference_scores)
                    if ref_score >= threshold
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize("least", [0.5, 0.75])
def test_reports_max_similarity_for_all_copies_meeting_threshold(spark, least):
    # The benchmark items and their edited copies are synthetic.
    rng = random.Random(5)
    items = [generate_random_words(rng, n) for n in range(15, 60) for _ in range(10)]
    copies = (apply_random_edits(rng, item, rng.randint(1, 4)) for item in items)
    texts = [
        generate_random_words(rng, rng.choice([0, 9]))
        + c
        + generate_random_words(rng, rng.choice([0, 9]))
        for c in copies
    ]
    reference_scores = [
        max_window_similarity(words, item) for words, item in zip(texts, items)
    ]
    actual = leaks(
        spark,
        map(" ".join, texts),
        map(" ".join, items),
        MatchConfig(min_similarity=least),
    )

    assert sum(least <= score < least + 0.05 for score in reference_scores) >= 20
    assert actual == [
        ([i], score) if score >= least else ([], 0.0)
        for i, score in enumerate(reference_scores)
    ]


def test_repeated_and_shared_shingles_match_brute_force(spark):
    rng = random.Random(6)
    samples = [
        tuple(rng.choices(["a", "bcd"], k=rng.randint(5, 24))) for _ in range(80)
    ]
    items = sorted(set(samples[:20]))
    texts = samples[20:]
    expected = []
    for words in texts:
        reference_scores = (max_window_similarity(words, item) for item in items)
        scores = {i: score for i, score in enumerate(reference_scores) if score >= 0.75}
        expected.append((list(scores), max(scores.values(), default=0.0)))
    assert leaks(spark, map(" ".join, texts), map(" ".join, items)) == expected


def test_simhash_search_detects_exact_copies(spark):
    rng = random.Random(7)
    item, clean_text = (" ".join(generate_random_words(rng, 30)) for _ in range(2))
    actual = leaks(
        spark, [f"{clean_text} {item}", clean_text], [item], MatchConfig(radius=3)
    )
    assert actual == [([0], 1.0), ([], 0.0)]


def test_flags_question_without_answer_but_ignores_shared_instruction(spark):
    rng = random.Random(3)
    instruction, *lines = (" ".join(generate_random_words(rng, 20)) for _ in range(5))
    items = ["\n".join([instruction, *lines[:2]]), "\n".join([instruction, *lines[2:]])]
    assert leaks(spark, [instruction, f"Quiz: {lines[2]}?"], items) == [
        ([], 0.0),
        ([1], 1.0),
    ]


def test_drop_contaminated_handles_edge_case_documents_and_items(spark):
    rng = random.Random(4)
    item, null_id_item, clean_text = (
        " ".join(generate_random_words(rng, 30)) for _ in range(3)
    )
    halves = [item[: len(item) // 2], item[len(item) // 2 :]]
    rows = with_edge_case_rows(
        [clean_text, item, f"{clean_text} {null_id_item}", *halves]
    )
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark_df = create_docs_df(spark, items, id_name="item_id")
    clean_df = drop_contaminated(
        add_clashing_columns(create_docs_df(spark, rows).coalesce(1)), benchmark_df
    )
    expected = (
        row
        for row in rows
        if item not in (row[1] or "") and null_id_item not in (row[1] or "")
    )
    assert collect_multiset(clean_df) == Counter(
        (*row, *CLASHING_COLUMNS) for row in expected
    )
    assert leaks(spark, [item], []) == [([], 0.0)]


def test_window_size_approximates_passage_length():
    assert all(0.75 * n <= window_size(n) <= n for n in range(3, 3000))
    assert len({window_size(n) for n in range(1, 3000)}) < 35


@pytest.mark.parametrize("size", [1, 7, 255, 301])
def test_fingerprint_is_bitwise_majority_of_window_hashes(size):
    hashes = np.random.default_rng(1).integers(
        2**64, size=1500, dtype=np.uint64
    ) | np.uint64(255)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
        axis=2
    )
    expected = ((2 * bit_counts > size) << np.arange(64, dtype=np.uint64)).sum(axis=1)
    assert np.array_equal(WindowFingerprints(hashes, size).of_size(size), expected)


@pytest.mark.parametrize("radius", [0, 3, 6, 15])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(2**64, size=150, dtype=np.uint64), 2)
    noise = np.packbits(rng.random((3000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 3000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)
