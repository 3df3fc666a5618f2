"""Queries that run the corpus operators with standard settings on the tables in a data directory.

Each query takes ``(spark, data_dir)``. The directory contains ``documents.parquet`` (doc_id, text,
lang, source) and ``benchmark.parquet`` (item_id, text). A ``.sql`` file named after a query defines
its expected result for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from lossledger.llm import quality
from lossledger.llm.decontamination import find_contamination
from lossledger.llm.documents import read_corpus_table
from lossledger.llm.expressions import text_or_empty
from lossledger.llm.jaccard_join import jaccard_components
from lossledger.llm.language import identify_languages, train_language_model
from lossledger.llm.line_dedup import LineIndex
from lossledger.llm.mixing import Mixture, plan_mix, assign_cyclic_weights
from lossledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from lossledger.llm.suffix_dedup import remove_repeats
from lossledger.llm.token_counts import BytePairModel, count_tokens

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
N_FOLDS = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words, keeping the first occurrence."""
    return remove_repeats(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each text and flag whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir)
    metrics = docs.select(
        "doc_id", "text", quality.compute_text_metrics(text_or_empty()).alias("base")
    )
    n_words = col("base.n_words")
    n_repeat_words = col("base.n_repeat_words")
    base_failed = quality.is_short(n_words) | quality.is_repetitive(
        n_repeat_words, n_words
    )
    # The report needs these metrics anyway, so the base rules add no cost and run first.
    passed = ~base_failed & quality.plan_cascade(docs, quality.STYLE_RULES).isNull()
    return metrics.select(
        "doc_id", "base.*", base_failed.alias("base_failed"), passed.alias("kept")
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and hash each remaining text."""
    docs = read_corpus_table(spark, data_dir)
    report = LineIndex(spark).insert(docs).report(docs)
    return report.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    docs = read_corpus_table(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = plan_mix(docs, standard_mixture(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every text."""
    findings = find_secrets(read_corpus_table(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each text and flag texts that exceed the model's context length."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), BytePairModel.read(TOKENIZER)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus, with at most two copies per document, favouring longer ones."""
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return Mixture(weights, budget_share=1.5, max_copies=2, length_preference=0.1)
