"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

Texts are lowercased, stripped of punctuation and compared as word shingles. The search passages
are the benchmark items plus any long lines unique to one item, so a question is detected without
its answer, while an instruction shared between items does not count as contamination.

1. Look up each document shingle in the index of passage shingles.
2. For each passage-length window, the total weight of its hits is an upper bound on its overlap
   with the passage. Keep the window as a candidate if that bound meets the similarity threshold.
3. Verify each candidate by computing the exact weighted similarity.

This finds the same matches as a brute-force comparison of all windows with all passages.
Documents are never shuffled: the benchmark is sent to the executors in shards of bounded size,
and the documents are scanned once per shard.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    split,
    xxhash64,
    zeroifnull,
)

from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    select_with_document_key,
    packed,
    take_document_rows,
    prepare_texts_for_arrow,
)
from lossledger.llm.expressions import WORD_PATTERN
from lossledger.llm.simhash import HammingIndex, WindowFingerprints
from lossledger.llm.words import (
    Words,
    ngram_hashes,
    encode_lowercase_utf8,
    offsets,
    concat_ranges,
    slice_text_batches,
)
from lossledger.operators.joins import lookup
from lossledger.scratch import save

# The average benchmark shard stays within both limits, which bounds the size of its index.
PASSAGES_PER_SHARD = 5_000
BYTES_PER_SHARD = 2**23

# Fingerprint windows and verify candidates in chunks that fit in the CPU cache.
WINDOWS_PER_STEP = 2**15
VERIFIED_SHINGLES_PER_STEP = 2**19

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

# UTF-8 spaces and punctuation in Latin-1 (U+00A0-00BF) and General Punctuation (U+2000-203F).
_MULTIBYTE_PUNCTUATION = {
    b"\xc2": re.compile(rb"\xc2[\xa0-\xbf]"),
    b"\xe2": re.compile(rb"\xe2\x80[\x80-\xbf]"),
}


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark passages.

    Similarity is the weight of the shingles shared by a window and a passage, including repeats,
    divided by the mean of their total weights. A shingle's weight is the byte length of its words,
    so sequences of short, common words contribute little.

    If ``radius`` is None, the search is exact. Otherwise, only windows whose 64-bit SimHash is
    within that Hamming distance of a passage's are verified, which misses some edited copies.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int | None = None
    min_line_words: int = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and max ``similarity`` per row.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Items shorter than one
    shingle are ignored, and duplicate items are reported under their lowest id. Clean rows,
    including null and empty texts, have no item ids and a similarity of 0.
    """
    matches_by_doc = _matches(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    match_summary = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return lookup(
        select_with_document_key(docs), match_summary, DOCUMENT_KEY, "left", costly=True
    ).select(
        "doc_id",
        isnotnull("similarity").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated."""
    contaminated_keys = (
        _matches(docs, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return join_findings(packed(docs), contaminated_keys, "left_anti").select("row.*")


def window_size(n_shingles: int) -> int:
    """Round ``n_shingles`` down to a supported window size. Sizes are odd to avoid SimHash ties."""
    size = 1
    while (next_size := size + 2 * max(1, (size + 1) // 8)) <= n_shingles:
        size = next_size
    return size


def _passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    text = make_valid_utf8("text").alias("text")
    item_id = F.min("item_id").cast("bigint").alias("item_id")
    items = benchmark.where(col("text").isNotNull()).groupBy(text).agg(item_id)
    lines = items.withColumn("text", explode(array_distinct(split("text", "\n"))))
    long_lines = lines.where(regexp_count("text", lit(WORD_PATTERN)) >= min_line_words)
    unique_lines = (
        long_lines.groupBy("text")
        .agg(item_id, count("*").alias("n_items"))
        .where("n_items = 1")
    )
    return items.union(unique_lines.drop("n_items")).distinct()


def _matches(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``item_id`` and max ``similarity`` of each matching (document, passage) pair."""
    passages = save(
        _passages(benchmark, config.min_line_words),
        "passages",
        n_bytes=zeroifnull(F.sum(octet_length("text"))),
    )
    n_shards = 1 + max(
        passages.n_rows // PASSAGES_PER_SHARD,
        passages.measures["n_bytes"] // BYTES_PER_SHARD,
    )
    texts = prepare_texts_for_arrow(docs, make_valid_utf8("text").alias("text"))
    schema = "doc_id bigint, text_hash bigint, item_id bigint, similarity double"

    def search_shard(shard_id: int) -> str:
        shard = passages.rows.where(
            pmod(xxhash64("text"), n_shards) == shard_id
        ).toArrow()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _PassageIndex(shard["text"], config)
            for batch in slice_text_batches(batches):
                rows, passage_ids, similarities = index.best_matches(batch["text"])
                item_ids = shard["item_id"].combine_chunks().take(passage_ids)
                yield take_document_rows(
                    batch, rows, item_id=item_ids, similarity=similarities
                )

        return save(texts.mapInArrow(scan_partition, schema), "leaks").path

    return docs.sparkSession.read.schema(schema).parquet(
        *map(search_shard, range(n_shards))
    )


@dataclass(frozen=True)
class _Shingles:
    """Shingles for a batch of texts. Text ``i`` has ``counts[i]`` at offset ``words.bounds[i]``."""

    words: Words
    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> _Shingles:
        words = Words.of(
            [_replace_punctuation(text) for text in encode_lowercase_utf8(texts)]
        )
        byte_offsets = offsets(words.ends - words.starts)
        counts = np.maximum(np.diff(words.bounds) - n_words + 1, 0)
        weights = byte_offsets[n_words:] - byte_offsets[:-n_words]
        return cls(words, ngram_hashes(words.hashes, n_words), weights, counts)

    def cut_off(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and end offsets, clipped to the bounds of its text."""
        text_starts = self.words.bounds[rows]
        ends = np.minimum(starts + lengths, text_starts + self.counts[rows])
        return np.maximum(starts, text_starts), ends


class _OverlapSearch:
    """Finds all windows whose shingle overlap with a passage could meet the threshold."""

    def __init__(self, passages: _Shingles, min_similarity: float) -> None:
        self._min_similarity = min_similarity
        self._bounds = offsets(passages.counts)
        positions = concat_ranges(passages.words.bounds[:-1], passages.counts)
        self._hashes, self._numbers = np.unique(
            passages.hashes[positions], return_inverse=True
        )
        self._weights = passages.weights[positions]
        self._totals = np.diff(offsets(self._weights)[self._bounds])
        # Minimum overlap required for a match, given that a window weighs at least its overlap.
        self._least = np.maximum(
            np.floor(self._totals * min_similarity / (2 - min_similarity)), 1
        )
        # Prefilter on a sparse table of low hash bits so most shingles skip the binary search.
        self._known = np.zeros(8 << len(self._hashes).bit_length(), bool)
        self._known[self._slots(self._hashes)] = True

    def candidates(self, shingles: _Shingles) -> Iterator[np.ndarray]:
        """Yield batches of (text index, window start, passage index) candidates."""
        positions, shingle_ids = self._hits(shingles)
        hit_counts = np.bincount(shingle_ids, minlength=len(self._hashes))
        postings = positions[np.argsort(shingle_ids)]
        posting_offsets = offsets(hit_counts)
        matched_weights = np.diff(
            offsets(self._weights * (hit_counts[self._numbers] > 0))[self._bounds]
        )
        cum_weights = offsets(shingles.weights)
        for passage_id in np.flatnonzero(matched_weights >= self._least):
            passage_shingles = np.unique(
                self._numbers[self._bounds[passage_id] : self._bounds[passage_id + 1]]
            )
            hits = np.sort(
                postings[
                    concat_ranges(
                        posting_offsets[passage_shingles], hit_counts[passage_shingles]
                    )
                ]
            )
            yield self._windows(shingles, cum_weights, hits, passage_id)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._known) - 1)

    def _hits(self, shingles: _Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the text shingles that occur in any passage."""
        positions = np.flatnonzero(self._known.take(self._slots(shingles.hashes)))
        hashes = shingles.hashes[positions]
        rows = shingles.words.text_of(positions)
        shingle_ids = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        in_bounds = positions < shingles.words.bounds[rows] + shingles.counts[rows]
        is_hit = in_bounds & (self._hashes[shingle_ids] == hashes)
        return positions[is_hit], shingle_ids[is_hit]

    def _windows(
        self,
        shingles: _Shingles,
        cum_weights: np.ndarray,
        hits: np.ndarray,
        passage_id: int,
    ) -> np.ndarray:
        """Return the candidate windows for a passage, generating each once from its first hit."""
        length = self._bounds[passage_id + 1] - self._bounds[passage_id]
        passage_weight = self._totals[passage_id]
        rows = shingles.words.text_of(hits)
        cum_hit_weights = offsets(shingles.weights[hits])
        gaps = np.append(
            length, np.where(np.diff(rows), length, np.minimum(np.diff(hits), length))
        )
        max_overlap = (
            cum_hit_weights[np.searchsorted(hits, hits + length)] - cum_hit_weights[:-1]
        )
        n_windows = np.where(max_overlap >= self._least[passage_id], gaps, 0)
        starts = concat_ranges(hits - n_windows + 1, n_windows)
        rows = np.repeat(rows, n_windows)
        clipped_starts, ends = shingles.cut_off(rows, starts, length)
        hit_weight = (
            cum_hit_weights[np.searchsorted(hits, ends)]
            - cum_hit_weights[np.searchsorted(hits, clipped_starts)]
        )
        upper_bound = (
            2
            * np.minimum(hit_weight, passage_weight)
            / (cum_weights[ends] - cum_weights[clipped_starts] + passage_weight)
        )
        windows = np.stack([rows, starts, np.full_like(rows, passage_id)])
        return windows[:, upper_bound >= self._min_similarity]


class _FingerprintSearch:
    """Finds candidates by the SimHash of each passage's center window, with one index per size."""

    def __init__(self, passages: _Shingles, radius: int) -> None:
        sizes = np.array(
            [window_size(n) if n else 0 for n in passages.counts], np.int64
        )
        self._margins = (passages.counts - sizes) // 2
        self._indexes = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            passage_ids = np.flatnonzero(sizes == size)
            starts = passages.words.bounds[passage_ids] + self._margins[passage_ids]
            center_windows = [
                WindowFingerprints(passages.hashes[s : s + size], size) for s in starts
            ]
            fingerprints = np.concatenate(
                [window.of_size(size) for window in center_windows]
            )
            self._indexes[size] = passage_ids, HammingIndex(fingerprints, radius)

    def candidates(self, shingles: _Shingles) -> Iterator[np.ndarray]:
        """Yield batches of (text index, window start, passage index) candidates."""
        max_size = max(self._indexes, default=0)
        for chunk_start in range(
            0, len(shingles.hashes) if max_size else 0, WINDOWS_PER_STEP
        ):
            chunk = shingles.hashes[
                chunk_start : chunk_start + WINDOWS_PER_STEP + max_size - 1
            ]
            windows = WindowFingerprints(chunk, max_size)
            candidates = []
            for size, (indexed_ids, index) in self._indexes.items():
                positions, matches = index.search(
                    windows.of_size(size)[:WINDOWS_PER_STEP]
                )
                positions = positions + chunk_start
                passage_ids = indexed_ids[matches]
                rows = shingles.words.text_of(positions)
                # Windows that cross into the next text would make results depend on row order.
                in_bounds = (
                    positions + size
                    <= shingles.words.bounds[rows] + shingles.counts[rows]
                )
                starts = positions - self._margins[passage_ids]
                candidates.append(np.stack([rows, starts, passage_ids])[:, in_bounds])
            yield np.hstack(candidates)


class _PassageIndex:
    """Searches texts for the passages of one shard and verifies the candidate matches."""

    def __init__(self, texts: pa.Array, config: MatchConfig) -> None:
        self._matching = config
        self._passages = passages = _Shingles.of(texts, config.shingle_words)
        if config.radius is None:
            self._search = _OverlapSearch(passages, config.min_similarity)
        else:
            self._search = _FingerprintSearch(passages, config.radius)

    def best_matches(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, passage index and max similarity of each matching pair."""
        shingles = _Shingles.of(texts, self._matching.shingle_words)
        best_scores = {}
        for rows, starts, passage_ids in self._candidates(shingles):
            similarities = self._similarities(shingles, rows, starts, passage_ids)
            for i in np.flatnonzero(similarities >= self._matching.min_similarity):
                pair = rows[i], passage_ids[i]
                best_scores[pair] = max(best_scores.get(pair, 0), similarities[i])
        pairs = np.array(list(best_scores), np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1], np.array(list(best_scores.values()), float)

    def _candidates(self, shingles: _Shingles) -> Iterator[np.ndarray]:
        for batch in self._search.candidates(shingles):
            n_chunks = (
                1 + self._passages.counts[batch[2]].sum() // VERIFIED_SHINGLES_PER_STEP
            )
            yield from np.array_split(batch, n_chunks, axis=1)

    def _similarities(
        self,
        shingles: _Shingles,
        rows: np.ndarray,
        starts: np.ndarray,
        passage_ids: np.ndarray,
    ) -> np.ndarray:
        """Score each passage against a window of the same length, clipped to the text bounds."""
        passages = self._passages
        clipped_starts, ends = shingles.cut_off(
            rows, starts, passages.counts[passage_ids]
        )
        window_bags = _ShingleBags.of(shingles, clipped_starts, ends - clipped_starts)
        passage_bags = _ShingleBags.of(
            passages, passages.words.bounds[passage_ids], passages.counts[passage_ids]
        )
        _, window_idx, passage_idx = np.intersect1d(
            window_bags.keys, passage_bags.keys, True, return_indices=True
        )
        shared_weights = np.minimum(
            window_bags.weights[window_idx], passage_bags.weights[passage_idx]
        )
        overlap = np.bincount(window_bags.bags[window_idx], shared_weights, len(rows))
        return (
            2
            * overlap
            / (window_bags.totals(len(rows)) + passage_bags.totals(len(rows)))
        )


@dataclass(frozen=True)
class _ShingleBags:
    """A batch of weighted shingle multisets. Each key identifies a (shingle, bag) pair."""

    keys: np.ndarray
    bags: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, shingles: _Shingles, starts: np.ndarray, lengths: np.ndarray
    ) -> _ShingleBags:
        positions = concat_ranges(starts, lengths)
        bag_ids = np.repeat(np.arange(len(starts)), lengths)
        keys = shingles.hashes[positions] + bag_ids.astype(np.uint64)
        keys, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        return cls(
            keys, bag_ids[first_idx], shingles.weights[positions[first_idx]] * counts
        )

    def totals(self, n_bags: int) -> np.ndarray:
        return np.bincount(self.bags, self.weights, n_bags)


def _replace_punctuation(text: bytes) -> bytes:
    for lead_byte, pattern in _MULTIBYTE_PUNCTUATION.items():
        if lead_byte in text:
            text = pattern.sub(b" ", text)
    return text.translate(_PUNCTUATION_TO_SPACES)
