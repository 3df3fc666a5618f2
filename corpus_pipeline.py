"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with their input
columns. ``sf_dir`` is the data directory containing ``documents.parquet`` and
``benchmark.parquet``. See each operator's docstring for how it handles nulls, duplicates and ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lossledger.llm.decontamination import drop_contaminated
from lossledger.llm.documents import read_corpus_table
from lossledger.llm.jaccard_join import drop_near_duplicates
from lossledger.llm.language import keep_languages, train_language_model
from lossledger.llm.line_dedup import drop_frequent_lines
from lossledger.llm.mixing import mix_sources
from lossledger.llm.queries import is_held_out, standard_mixture
from lossledger.scratch import keep


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts in unknown languages."""
    return keep_languages(docs, train_language_model(docs.where(~is_held_out())))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, keeping all rows and updating ``n_chars``."""
    cleaned_df = drop_frequent_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping texts with no words."""
    return mix_sources(docs, standard_mixture(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
