import random
from collections import Counter, defaultdict

import pytest

from lossledger.llm import documents
from lossledger.llm.mixing import Mixture, mix_sources, plan_mix, assign_cyclic_weights
from tests.comparing import collect_multiset, get_query_plan, settings, collect_tuples
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_docs_df,
    add_clashing_columns,
    with_edge_case_rows,
    split_words,
)


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_docs_df(
        spark, [(1, "", source) for source in ("b", None, "é", "B", "b", "")], "source"
    )
    weights = dict(collect_tuples(assign_cyclic_weights(docs, (3, 1, 2))))
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Splitting 1,500 words 3:2:1 exceeds a's cap; splitting the remaining 1,300 2:1 exceeds b's.
    sizes = {"a": 100, "b": 400, "c": 450, "unweighted": 50, "blank": 0}
    rows = [
        (i, "w " * (size // 10), name)
        for name, size in sizes.items()
        for i in range(10)
    ]
    mixture = Mixture(
        create_weights_df(spark, a=3.0, b=2.0, c=1.0, blank=5.0), budget_share=1.5
    )
    plan_rows = plan_mix(create_docs_df(spark, rows, "source"), mixture).collect()
    targets = {"a": 200, "b": 800, "c": 500, "unweighted": 0, "blank": 0}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        targets, 1e-12
    )
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert Counter((row.source, row.copies) for row in plan_rows) == {
        ("a", 2): 10,
        ("b", 2): 10,
        ("c", 1): 9,
        ("c", 2): 1,
        ("unweighted", 0): 10,
        ("blank", 0): 10,
    }


def test_meets_targets_within_tolerance_regardless_of_partitioning(spark):
    rng = random.Random(1)
    doc_rows = with_edge_case_rows(["w " * rng.randint(1, 60) for _ in range(900)])
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [(doc_id, text, sources[(doc_id or 0) % 6]) for doc_id, text in doc_rows]
    docs = add_clashing_columns(create_docs_df(spark, rows, "source"))
    mixture = Mixture(
        assign_cyclic_weights(docs, (3, 1, 2)), budget_share=1.2, length_preference=0.5
    )
    plan_rows = collect_tuples(plan_mix(docs, mixture))

    sampled_sizes = defaultdict(int)
    targets = {}
    copies = {}
    for doc_id, source, size, _, target, n_copies in plan_rows:
        assert 0 <= n_copies <= (2 if size else 0)
        sampled_sizes[source] += n_copies * size
        targets[source], copies[doc_id, size] = target, n_copies
    assert len(plan_rows) == len(rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 60 for source, target in targets.items()
    )

    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, multi_partition_conf):
        actual = collect_multiset(mix_sources(docs, mixture))
    expected_rows = (
        row for row in rows for _ in range(copies[row[0], len(split_words(row[1]))])
    )
    assert actual == Counter((*row, *CLASHING_COLUMNS) for row in expected_rows)


def test_assigns_copy_counts_without_shuffle_or_per_document_lookup_table(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_FINDINGS_BYTES", 2000)
    docs = create_docs_df(
        spark, [(i, "w w", "a") for i in range(3000)], "source"
    ).checkpoint()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 0}):
        mixed_df = mix_sources(
            docs, Mixture(create_weights_df(spark, a=1.0), budget_share=1.5)
        )
        assert "hashpartitioning" not in get_query_plan(mixed_df, "simple")
        assert Counter(collect_multiset(mixed_df).values()) == {1: 1500, 2: 1500}


def test_caps_preferred_documents_and_reallocates_remaining_budget(spark):
    # A length-weighted budget of 1,950 words would sample the long documents more than twice.
    # Capping them at two copies leaves a budget of 150 for the 300 words in short documents.
    rows = [(i, "w " * (3 if i < 300 else 1), "a") for i in range(600)]
    mixture = Mixture(
        create_weights_df(spark, a=1.0), budget_share=1950 / 1200, length_preference=2
    )
    plan_df = plan_mix(create_docs_df(spark, rows, "source"), mixture)
    assert collect_multiset(plan_df.select("size", "copies")) == {
        (3, 2): 300,
        (1, 1): 150,
        (1, 0): 150,
    }


def test_samples_documents_with_length_weighted_probabilities(spark):
    # Inclusion probabilities of 0.2, 0.4 and 0.8 for lengths 1, 2 and 4 sample 4.2 of every 7 words.
    rows = [(i, "w " * 2 ** (i % 3), "a") for i in range(6000)]
    mixture = Mixture(
        create_weights_df(spark, a=1.0), budget_share=0.6, length_preference=1
    )
    plan_df = plan_mix(create_docs_df(spark, rows, "source"), mixture)
    sampling_rates = dict(collect_tuples(plan_df.groupBy("size").avg("copies")))
    assert sampling_rates == pytest.approx({1: 0.2, 2: 0.4, 4: 0.8}, abs=0.03)
