import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lossledger.llm import jaccard_join
from lossledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from lossledger.llm.prefix_tree import PrefixTree, TokenSets
from lossledger.llm.shingle_sets import ShingleSets
from tests.comparing import collect_multiset, reference_connected_components, settings
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    ascii_lower,
    apply_random_edits,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
    with_edge_case_rows,
    split_words,
)


def reference_jaccard_components(rows, shingle_words=5, threshold_pct=75):
    """Compute each row's ID, shingle count, component ID and degree by comparing all pairs of rows."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        offsets = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_words]) for i in offsets})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    components = reference_connected_components(
        [*edges, *((i, i) for i in range(len(rows)))]
    )
    degrees = Counter(i for edge in edges for i in edge)

    def get_min_doc_id(component):
        ids = (rows[i][0] for i in components if components[i] == component)
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingle_sets[i]), get_min_doc_id(components[i]), degrees[i])
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build a near-duplicate cluster, an edit chain, templated texts, borderline pairs and singletons."""
    rng = random.Random(1)
    original, template, chain_text, long_text = (
        generate_random_words(rng, n) for n in (150, 60, 100, 20_000)
    )
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(60)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [
        template + generate_random_words(rng, rng.randint(0, 25)) for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        [word.upper() for word in original],
    ]
    for n_shingles in (74, 75):
        full_text = generate_random_words(rng, 104)
        texts += [full_text, full_text[: n_shingles + 4]]
    texts += [generate_random_words(rng, 30) for _ in range(20)] + [
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["two"],
    ]
    rng.shuffle(texts)
    return with_edge_case_rows([" ".join(words) for words in texts])


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "PATHS_PER_BLOCK", 4)


def test_components_and_degrees_match_brute_force(spark, rows):
    components_df = jaccard_components(
        add_clashing_columns(create_docs_df(spark, rows))
    )
    assert collect_multiset(components_df) == Counter(
        reference_jaccard_components(rows)
    )


def test_finds_all_edges_in_clusters_spanning_many_blocks(spark, rows, small_blocks):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_multiset(
            jaccard_components(
                create_docs_df(spark, rows), shingle_words=3, threshold=0.8
            )
        )
    assert actual == Counter(reference_jaccard_components(rows, 3, 80))


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows, small_blocks):
    expected = Counter()
    for row, (doc_id, n_shingles, component_id, _) in zip(
        rows, reference_jaccard_components(rows)
    ):
        if not n_shingles:
            expected[(*row, *CLASHING_COLUMNS)] += 1
        elif doc_id == component_id:
            expected[(*row, *CLASHING_COLUMNS)] = 1
    assert (
        collect_multiset(
            drop_near_duplicates(add_clashing_columns(create_docs_df(spark, rows)))
        )
        == expected
    )


def test_dense_cluster_skips_cross_block_comparisons(spark, small_blocks, monkeypatch):
    original = generate_random_words(random.Random(2), 400)
    near_duplicates = [
        (i, " ".join([*original[:i], "edit", *original[i + 1 :]])) for i in range(400)
    ]
    captured = {}
    find_comparisons = jaccard_join._meetings

    def spy_find_comparisons(block_assignments, threshold):
        captured.update(
            placed=block_assignments,
            meetings=find_comparisons(block_assignments, threshold),
        )
        return captured["meetings"]

    monkeypatch.setattr(jaccard_join, "_meetings", spy_find_comparisons)
    components_df = jaccard_components(create_docs_df(spark, near_duplicates)).select(
        "component_id", "n_links"
    )
    assert collect_multiset(components_df) == {(0, 399): 400}
    assert (
        captured["placed"].select("block").distinct().count() > 50
        and captured["meetings"].isEmpty()
    )


def test_templated_pages_collapse_to_one_path_per_size(spark):
    rng = random.Random(3)
    template = generate_random_words(rng, 104)
    suffixes = (
        [f"page{i}", *generate_random_words(rng, 9 + i % 4 * 10)] for i in range(2000)
    )
    pages = list(enumerate(" ".join(template + suffix) for suffix in suffixes))
    paths = ShingleSets.of(create_docs_df(spark, pages), 5, Fraction(3, 4)).paths
    assert collect_multiset(paths.select("size", "copies")) == {
        (110, 500): 1,
        (120, 500): 1,
        (130, 500): 1,
    }


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_pruning_preserves_all_matching_pairs(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 400, size=9)
    membership = rng.random((60, 9)) < np.linspace(0.95, 0.3, 9)
    membership = membership[membership.any(axis=1)]
    sizes = membership @ weights + rng.integers(100, size=len(membership))
    token_sets = TokenSets([np.flatnonzero(row) for row in membership], sizes)
    overlaps = (membership * weights) @ membership.T
    expected = 4 * overlaps >= 3 * (sizes[:, None] + sizes - overlaps)
    assert np.array_equal(
        PrefixTree(token_sets, weights).links(token_sets, Fraction(3, 4)), expected
    )
