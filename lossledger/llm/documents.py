"""Helpers for keying documents and joining per-document results (findings) back to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, struct, xxhash64

from lossledger.operators.bloom import BloomFilter
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, null_safe_join
from lossledger.operators.sizing import get_broadcast_threshold
from lossledger.scratch import new_folder

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

DOCUMENT_KEY = ("doc_id", "text_hash")

# Texts and shingles are much larger than their findings, so broadcasting a findings table of up
# to this many uncompressed bytes is cheaper than shuffling them.
MAX_FINDINGS_BYTES = 2**26

# For larger tables, broadcast a Bloom filter of the join keys instead. At these limits the filter
# takes 64 MB and still rejects two thirds of non-matching rows.
MAX_SIEVE_BLOCKS = 800_000
MAX_SIEVED_KEYS = 100_000_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key (``doc_id``, ``text_hash``), followed by ``columns``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, xxhash64("text").alias("text_hash"), *columns)


def prepare_texts_for_arrow(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """The :func:`identified` texts, in a session that hands them to Python in small batches."""
    limit_arrow_batches(docs.sparkSession)
    return select_with_document_key(docs, text)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless already configured. Results are not affected.

    Spark's default suits short rows. With texts, both the executor and each Python worker would
    hold several off-heap copies of a batch of tens of megabytes, and never release that memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def packed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like :func:`select_with_document_key`, nesting the input in ``row`` to avoid name clashes."""
    return select_with_document_key(docs, struct("*").alias("row"), *columns)


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a struct that sorts by document key with null ids last, then by ``tiebreakers``."""
    return struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, *tiebreakers)


def take_document_rows(source: Rows, rows: np.ndarray, **columns: object) -> Rows:
    """Take the document keys at ``rows`` of an Arrow batch or table, and append ``columns``."""
    result = source.select(DOCUMENT_KEY).take(rows)
    for name, values in columns.items():
        result = result.append_column(name, pa.array(values))
    return result


def join_findings(
    large_df: DataFrame,
    findings: DataFrame | Dimension,
    how: str = "inner",
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Join ``findings`` to ``large_df`` using null-safe key equality.

    The findings are materialised, and their size selects one of three equivalent join strategies.
    Up to ``MAX_FINDINGS_BYTES``, they are broadcast. Up to ``MAX_SIEVED_KEYS``, a Bloom filter
    limits the shuffle to rows of ``large_df`` that may match. Beyond that, or if broadcasts are
    disabled, all rows are shuffled. Shuffle joins salt hot keys.
    """
    if isinstance(findings, DataFrame):
        findings = Dimension.computed(findings, keys, "findings")
    if (
        get_broadcast_threshold(large_df.sparkSession) < 0
        or findings.n_rows > MAX_SIEVED_KEYS
    ):
        return findings.join(large_df, how)
    if findings.is_small or findings.n_bytes <= MAX_FINDINGS_BYTES:
        return null_safe_join(large_df, broadcast(findings.rows), findings.keys, how)
    candidates, unmatched = _split_candidates(large_df, findings)
    joined = findings.join(candidates, how)
    return (
        union_by_name([joined, unmatched]) if how in ("left", "left_anti") else joined
    )


def _split_candidates(
    large_df: DataFrame, findings: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches: one scan each, no shuffle."""
    key_hash = findings.key_hash(large_df)
    folder = new_folder(large_df.sparkSession, "sieve")
    keys = findings.rows.select(key_hash.alias("key"))
    bloom_filter = BloomFilter.build(keys, "key", folder, MAX_SIEVE_BLOCKS)
    flagged = replace(bloom_filter, blocks=broadcast(bloom_filter.blocks)).mark(
        large_df, key_hash
    )
    is_candidate = col("maybe_known")
    return flagged.where(is_candidate).drop(is_candidate), flagged.where(
        ~is_candidate
    ).drop(is_candidate)
