"""Build pruned, frequency-ordered shingle sets from texts for a similarity join.

Shingles are compared by 64-bit hashes and whole sets by 128-bit ones.

A shingle that occurs in only one set is *private*. It only contributes to that set's size, and a
set with too many of them cannot reach the similarity threshold. This prunes most of a corpus. Among
the remaining sets, shingles that occur in exactly the same sets are interchangeable, so they are
collapsed into one weighted *token*. Two near-duplicates then share one token instead of hundreds.
Sets with the same size and tokens, such as pages from one template, have the same similarity to
any other set, so they are all grouped into one *path*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    document_sort_key,
    prepare_texts_for_arrow,
)
from lossledger.llm.prefix_tree import is_similar
from lossledger.llm.words import (
    Words,
    ngram_hashes,
    run_starts,
    slice_text_batches,
    encode_utf8,
)
from lossledger.scratch import materialise, save

Batches = Iterator[pa.RecordBatch]

FINGERPRINT_COLUMNS = ("high", "low")

SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 32

# Each slice of texts emits one row per bucket, so larger slices produce fewer, larger rows.
COUNTING_SLICE_BYTES = 2**22

_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class ShingleSets:
    """The four materialised tables that feed the similarity join.

    - ``rows`` has every input row, with ``n_shingles`` and the ``FINGERPRINT_COLUMNS`` of its set.
    - ``distinct`` has the fingerprint of every non-empty set, with its row count ``copies`` and
      its ``first`` document.
    - ``on_paths`` maps the fingerprint of each candidate set to the ``digest`` of its path.
    - ``paths`` has each ``path`` with its digest, ``size`` and ``tokens``, and the ``copies`` and
      ``first`` across its sets. Tokens are sorted by ascending set frequency. Two similar sets
      share one of their ``rarest`` (prefix) tokens, each of which carries ``remaining``, the total
      weight of that token and all later ones.
    """

    rows: DataFrame
    distinct: DataFrame
    on_paths: DataFrame
    paths: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, n_words: int, threshold: Fraction) -> ShingleSets:
        texts = prepare_texts_for_arrow(docs)
        shingled = texts.mapInArrow(
            partial(_fingerprints, n_words),
            "doc_id bigint, text_hash bigint, n_shingles bigint, high bigint, low bigint",
        )
        saved = save(shingled, "shingled", n_shingles=zeroifnull(F.sum("n_shingles")))
        grouped = (
            saved.rows.where("n_shingles > 0")
            .groupBy(*FINGERPRINT_COLUMNS, col("n_shingles").alias("size"))
            .agg(count("*").alias("copies"), F.min(document_sort_key()).alias("first"))
        )
        sets = materialise(
            grouped.withColumn("set_id", monotonically_increasing_id()), "sets"
        )

        private_counts = _estimate_private_counts(
            texts, n_words, threshold, saved.measures["n_shingles"]
        )
        max_overlap = col("size") - zeroifnull("n_private")
        candidates = (
            sets.join(private_counts, "high", "left")
            .where(is_similar(max_overlap, col("size") + max_overlap, threshold))
            .select("first.doc_id", "first.text_hash", "set_id")
        )
        candidate_texts = (
            join_findings(texts, candidates).select("set_id", "text").distinct()
        )
        postings = candidate_texts.mapInArrow(
            partial(_build_postings, n_words), "set_id bigint, shingle bigint"
        )
        postings = materialise(postings, "postings")
        ordered = materialise(
            _order_tokens_by_frequency(postings, sets, threshold), "ordered_sets"
        )

        paths = ordered.groupBy("digest", "size").agg(
            F.min("set_id").alias("path"),
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            *(any_value(name).alias(name) for name in ("tokens", "rarest")),
        )
        on_paths = ordered.select(*FINGERPRINT_COLUMNS, "digest")
        return cls(saved.rows, sets, on_paths, materialise(paths, "paths"))


def shingle_hashes(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of([text.lower() for text in encode_utf8(texts)])
    ngrams = ngram_hashes(words.hashes, n_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= n_words:
            hashes = np.sort(ngrams[start : end - n_words + 1])
        else:
            hashes = ngram_hashes(words.hashes[start:end], max(end - start, 1))
        sets.append(hashes[run_starts(hashes)])
    return sets


def _fingerprints(n_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = shingle_hashes(batch["text"], n_words)
        columns = [
            *batch.select(DOCUMENT_KEY).columns,
            list(map(len, sets)),
            *_fingerprint_halves(sets),
        ]
        yield pa.record_batch(
            columns, names=[*DOCUMENT_KEY, "n_shingles", *FINGERPRINT_COLUMNS]
        )


def _fingerprint_halves(sets: list[np.ndarray]) -> np.ndarray:
    """Return the high and low 64-bit halves of the sets' fingerprints."""
    digests = b"".join(xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets)
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()


def _build_postings(n_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        sets = shingle_hashes(batch["text"], n_words)
        set_ids = np.repeat(batch["set_id"].to_numpy(), list(map(len, sets)))
        yield pa.record_batch(
            {"set_id": set_ids, "shingle": np.concatenate(sets).view(np.int64)}
        )


def _estimate_private_counts(
    texts: DataFrame, n_words: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return ``n_private``, a lower bound on each set's private shingle count.

    Sets are keyed by the ``high`` half of their fingerprint. An underestimate only passes a set on
    to the exact comparison, so it is enough to sample twice the fraction of buckets that would have
    to be private, and to compare 32 bits of each hash within its bucket. Shingles are deduplicated
    within each slice before the shuffle, so frequent ones cause no skew.
    """
    n_buckets = MIN_BUCKETS + n_shingles // SHINGLES_PER_BUCKET
    assign_buckets = partial(
        _partition_into_buckets,
        n_words,
        n_buckets,
        int(2 * (1 - threshold) * n_buckets) + 1,
    )
    schema = "bucket bigint, codes array<int>, owners array<bigint>"
    buckets = texts.select("text").mapInArrow(assign_buckets, schema).groupBy("bucket")
    counts = buckets.applyInArrow(_count_private, "high bigint, n bigint")
    return counts.groupBy("high").agg(F.sum("n").alias("n_private"))


def _partition_into_buckets(
    n_words: int, n_buckets: int, n_examined: int, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches, COUNTING_SLICE_BYTES):
        chunks = slice_text_batches([batch])
        sets = [
            shingles
            for chunk in chunks
            for shingles in shingle_hashes(chunk["text"], n_words)
        ]
        hashes = np.concatenate(sets)
        owners = np.repeat(_fingerprint_halves(sets)[0], list(map(len, sets)))
        buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
        sampled = np.flatnonzero(buckets < n_examined)
        unique_idx, owners = _find_sole_owners(hashes[sampled], owners[sampled])
        codes = hashes[sampled[unique_idx]].astype(np.int32)
        buckets = buckets[sampled[unique_idx]]

        # Sort by owner within each bucket, because runs of one owner compress well.
        order = np.lexsort([owners.astype(np.uint16), buckets])
        starts = run_starts(buckets[order])
        bounds = np.append(starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int64),
                "codes": pa.ListArray.from_arrays(bounds, codes[order]),
                "owners": pa.ListArray.from_arrays(bounds, owners[order]),
            }
        )


def _count_private(bucket: pa.Table) -> pa.Table:
    codes, owners = (
        bucket[c].combine_chunks().flatten().to_numpy() for c in ("codes", "owners")
    )
    _, sole_owners = _find_sole_owners(codes, owners)
    set_keys, counts = np.unique(
        sole_owners[sole_owners != _MULTIPLE_OWNERS], return_counts=True
    )
    return pa.table({"high": set_keys, "n": counts})


def _find_sole_owners(
    codes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct code, and its owner (``_MULTIPLE_OWNERS`` if shared)."""
    order = np.argsort(codes)
    runs = run_starts(codes[order])
    owners = owners[order]
    min_owners = np.minimum.reduceat(owners, runs)
    max_owners = np.maximum.reduceat(owners, runs)
    return order[runs], np.where(min_owners == max_owners, min_owners, _MULTIPLE_OWNERS)


def _order_tokens_by_frequency(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        F.min("set_id").alias("least"),
        bit_xor(xxhash64("set_id")).alias("digest"),
    )
    tokens = (
        shingle_stats.where("frequency > 1")
        .groupBy("frequency", "least", "digest")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
        .select("shingle", "frequency", "weight")
    )
    token_postings = join_findings(
        postings, tokens, keys=["shingle"]
    ).withColumnRenamed("shingle", "token")
    frequency_desc_window = Window.partitionBy("set_id").orderBy(
        desc("frequency"), desc("token")
    )
    set_tokens = token_postings.join(sets, "set_id")
    ranked = set_tokens.withColumn(
        "remaining", F.sum("weight").over(frequency_desc_window)
    )

    remaining = col("remaining")
    in_prefix = is_similar(remaining, col("size") + remaining, threshold)
    ordered = ranked.groupBy(*sets.columns).agg(
        sort_array(collect_list(struct("frequency", "token", "weight"))).alias(
            "tokens"
        ),
        collect_list(when(in_prefix, struct("token", "remaining"))).alias("rarest"),
    )
    digest = md5(to_json(array_append("tokens.token", col("size"))))
    return ordered.where(size("rarest") > 0).withColumn("digest", digest)
