"""Tests for the named corpus queries and the pipeline on sample, edge-case and empty tables."""

import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length

import corpus_pipeline
from lossledger.catalog import equivalent_sql
from lossledger.llm import queries
from lossledger.llm.documents import read_corpus_table
from lossledger.scratch import materialise
from tests.comparing import collect_multiset, collect_tuples
from tests.failures import losing_shuffles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_docs_df,
    generate_random_words,
    add_clashing_columns,
)

QUERIES = (
    corpus_pipeline.run,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.shared_line_removal,
    queries.source_mix,
    queries.language_predictions,
    queries.secret_findings,
    queries.token_lengths,
    queries.benchmark_leaks,
)


def write_test_data(spark, data_dir, doc_rows, benchmark_rows=()):
    docs = create_docs_df(spark, doc_rows, "lang", "source")
    docs = add_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("bigint"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_docs_df(spark, benchmark_rows, id_name="item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.shared_line_removal]
)
def test_query_matches_equivalent_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(equivalent_sql()[query.__name__])
    result_df = query(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.near_duplicate_groups, queries.source_mix],
)
def test_result_is_unchanged_after_shuffle_data_loss(spark, sample_dir, query):
    with losing_shuffles(spark):
        recovered_rows = query(spark, sample_dir).orderBy("doc_id").collect()
    assert recovered_rows == query(spark, sample_dir).orderBy("doc_id").collect()


def test_predicts_languages_of_held_out_documents(spark, corpus_dir):
    labels = dict(
        collect_tuples(read_corpus_table(spark, corpus_dir).select("doc_id", "lang"))
    )
    predicted = collect_tuples(queries.language_predictions(spark, corpus_dir))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, *_ in predicted
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, is_held_out, lang, _ in predicted
        if is_held_out
    ]
    assert len(predicted) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_secret_and_quality_reports_match_known_values(spark, tmp_path):
    # The credential is synthetic.
    text = "a b c d e\na b c d e\né & token=0123456789abcdef"
    data_dir = write_test_data(spark, tmp_path, [(1, text, None, None)])
    spans = "assign:24:46,hex:30:46"
    digest = sha256(spans.encode()).hexdigest()
    assert collect_tuples(queries.secret_findings(spark, data_dir)) == [
        (1, 1, 0, 1, digest, spans)
    ]
    assert collect_tuples(queries.quality_verdicts(spark, data_dir)) == [
        (1, 13, 34, 1, 1, 10, True, False)
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_test_data(spark, tmp_path, [])
    with ThreadPoolExecutor(5) as pool:
        assert not any(
            pool.map(lambda query: collect_tuples(query(spark, data_dir)), QUERIES)
        )


def test_pipeline_stages_produce_expected_output_with_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rng = random.Random(1)
    clean_docs = [generate_random_words(rng, 150) for _ in range(30)]
    benchmark_item = generate_random_words(rng, 30)
    injected_docs = {
        30: clean_docs[0],
        31: apply_random_edits(rng, clean_docs[1], 2),
        32: [*generate_random_words(rng, 90), *benchmark_item],
    }
    texts = {
        i: " ".join(words)
        for i, words in (dict(enumerate(clean_docs)) | injected_docs).items()
    }
    rows = [
        (i, f"{text}\nShare this page", "xx", ["a", None][i % 2])
        for i, text in texts.items()
    ]
    rows += [
        rows[2],
        (None, " ".join(generate_random_words(rng, 40_000)), None, None),
        (None, None, None, None),
    ]
    rows += [(40, text, "xx", "a") for text in EDGE_CASE_TEXTS]
    data_dir = write_test_data(spark, tmp_path, rows, [(1, " ".join(benchmark_item))])

    docs = read_corpus_table(spark, data_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
        result_df = materialise(stage(spark, flaky_df, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs, stage_outputs[name] = result_df, result_df.collect()

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name])

    assert (
        count_doc_ids("language_id")
        == count_doc_ids("line_dedup")
        == Counter([*texts, 2, None, 40, 40, 40])
    )
    assert {
        row.doc_id: row.text
        for row in stage_outputs["line_dedup"]
        if row.doc_id in texts
    } == texts
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert count_doc_ids("line_dedup") - count_doc_ids("near_duplicates") == Counter(
        [2, 30, 31]
    )
    assert count_doc_ids("near_duplicates") - count_doc_ids(
        "decontamination"
    ) == Counter([32])
    assert set(stage_outputs["mixing"]) <= set(stage_outputs["decontamination"])
    assert all(count_doc_ids("mixing")[i] == 2 for i in range(0, 30, 2))
