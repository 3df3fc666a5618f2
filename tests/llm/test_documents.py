"""Test that joining findings to documents gives the same result with every size-based join strategy."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lossledger.llm import documents
from lossledger.llm.documents import join_findings
from lossledger.llm.jaccard_join import drop_near_duplicates
from lossledger.llm.line_dedup import drop_frequent_lines
from lossledger.operators.joins import Dimension
from tests.comparing import collect_multiset, settings
from tests.llm.corpus import (
    apply_random_edits,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
)

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@pytest.fixture
def many_findings(spark, monkeypatch):
    """Treat findings as too large to broadcast; the Bloom filter of their keys can still be broadcast."""
    monkeypatch.setattr(documents, "MAX_FINDINGS_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 0}):
        yield


def reference_join(rows, findings, how):
    for row in rows:
        notes = [note for doc_id, note in findings if doc_id == row[0]]
        if how in ("inner", "left"):
            yield from ((*row, note) for note in notes or [None] * (how == "left"))
        elif bool(notes) == (how == "left_semi"):
            yield row


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_SIEVE_BLOCKS": 1}, {"MAX_SIEVED_KEYS": 0}],
    ids=["roomy", "full", "none"],
)
def test_joins_are_exact_regardless_of_bloom_filter_limits(
    spark, many_findings, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(documents, name, limit)
    rows = [
        *((i, f"text {i}") for i in range(600)),
        *[(4, "text 4")] * 300,
        (None, None),
    ]
    findings = [
        *((i, "found") for i in range(0, 700, 4)),
        (8, "twice"),
        (None, "no id"),
    ]
    # The findings use a narrower join key type (int vs. bigint), which must not change the key hashes.
    findings_df = spark.createDataFrame(findings, "doc_id int, note string")
    for how in JOIN_TYPES:
        joined_df = join_findings(
            create_docs_df(spark, rows), findings_df, how, ["doc_id"]
        )
        assert collect_multiset(joined_df) == Counter(
            reference_join(rows, findings, how)
        )


def test_documents_without_findings_are_not_shuffled(spark, many_findings, monkeypatch):
    docs = spark.range(4000).toDF("doc_id")
    shuffled_row_counts = []
    original_join = Dimension.join

    def spy_join(findings, facts, how):
        shuffled_row_counts.append(facts.count())
        return original_join(findings, facts, how)

    monkeypatch.setattr(Dimension, "join", spy_join)
    assert (
        join_findings(
            docs, docs.where("doc_id % 10 = 0"), "left_anti", ["doc_id"]
        ).count()
        == 3600
    )
    assert 400 <= sum(shuffled_row_counts) <= 410


def test_deduplication_keeps_expected_rows_with_bloom_filter(spark, many_findings):
    rng = random.Random(2)
    originals = [generate_random_words(rng, 120) for _ in range(12)]
    texts = map(
        " ".join, [*originals, originals[0], apply_random_edits(rng, originals[1], 1)]
    )
    rows = [*enumerate(texts), (None, None), (20, "")]
    rows_with_footer = [
        (i, text and f"{text}\nShare this page") for i, text in [*rows, rows[2]]
    ]
    docs = add_clashing_columns(create_docs_df(spark, rows_with_footer)).withColumn(
        "maybe_known", lit("own")
    )
    deduplicated_df = drop_near_duplicates(drop_frequent_lines(docs).checkpoint())
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [*rows[:12], *rows[14:]]
    )
