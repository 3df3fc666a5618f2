"""Find and deduplicate long repeated passages with a sparse suffix array.

A word is *repeated* if it lies in a window of ``min_words`` words that also occurs elsewhere, in
the same or another document. It is *removed* if that window occurred earlier, ordered by ``doc_id``
(nulls last) and position. Words are split on ASCII whitespace and compared exactly, by hash. The
result matches that of a full suffix array while using about a twentieth of the suffixes:

1. Count the seeds (see :mod:`~lossledger.llm.suffix_array`). Most occur once, and the words of
   their suffixes are never fetched.
2. Fetch the other suffixes with their context, and partition them into buckets by seed.
3. Sort each bucket, compare neighbours and extend the matches left and right.

A seed that is too frequent for one bucket is salted across several. Each of those reports the first
occurrence of each of its windows, and an aggregation finds the global first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lossledger.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    document_sort_key,
    take_document_rows,
    prepare_texts_for_arrow,
)
from lossledger.llm.expressions import bind, total
from lossledger.llm.suffix_array import (
    CODE,
    Anchors,
    find_matching_windows,
    window_hashes,
    word_codes,
)
from lossledger.llm.words import (
    Words,
    offsets,
    run_starts,
    slice_text_batches,
    encode_utf8,
)
from lossledger.operators.bitsets import WORD_BITS, pack
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension, with_group_totals
from lossledger.operators.sizing import get_shuffle_partitions
from lossledger.scratch import materialise

SUFFIXES_PER_BUCKET = 20_000
SUFFIXES_PER_SALT = 250

_SEEDS_SCHEMA = (
    "doc_id bigint, text_hash bigint, number bigint, seed bigint,"
    " first bigint, last bigint, removed boolean"
)
_SUFFIX_SCHEMA = (
    "doc_id bigint, text_hash bigint, position bigint, seed bigint, n_salts bigint,"
    " n_before bigint, context binary"
)
_WINDOWS_SCHEMA = "doc_id bigint, text_hash bigint, first bigint, last bigint, removed boolean, content bigint"


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side search steps, for windows of ``min_words`` and seeds of ``seed_words``."""

    min_words: int
    seed_words: int

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per sampled suffix, with its ``seed`` and index in its text (``number``).

        A periodic text contains the same suffix many times. Only the first occurrence gets a seed
        row, and all occurrences are emitted directly as repeated windows.
        """
        for batch in slice_text_batches(batches):
            words = Words.of(encode_utf8(batch["text"]))
            anchors = Anchors.of(words, self.min_words, self.seed_words)
            text_idx = words.text_of(anchors.positions)
            anchor_idx = np.arange(len(anchors.positions))
            originals = anchors.originals(words, self.min_words)
            ordinals = anchor_idx - np.searchsorted(text_idx, text_idx)
            is_duplicate = originals != anchor_idx
            seeds = take_document_rows(
                batch, text_idx, number=ordinals, seed=anchors.seeds
            ).filter(~is_duplicate)

            is_repeated = np.bincount(originals)[originals] > 1
            runs = run_starts(3 * text_idx + is_repeated + is_duplicate)
            lasts = anchors.lasts[runs + np.diff(runs, append=len(anchor_idx)) - 1]
            text_starts = words.bounds[text_idx[runs]]
            spans = {
                "first": anchors.firsts[runs] - text_starts,
                "last": lasts - text_starts,
            }
            windows = take_document_rows(
                batch, text_idx[runs], **spans, removed=is_duplicate[runs]
            )
            tables = [pa.table(seeds), pa.table(windows.filter(is_repeated[runs]))]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes selected by the ``wanted`` bitsets, with their windows' word codes."""
        for batch in slice_text_batches(batches):
            words = Words.of(encode_utf8(batch["text"]))
            anchors, codes = Anchors.of(
                words, self.min_words, self.seed_words
            ), word_codes(words)
            bitsets = batch["wanted"].flatten()
            bases, bits = (bitsets.field(name).to_numpy() for name in ("base", "bits"))
            bitset_idx, bit_positions = np.nonzero(
                bits[:, None] >> np.arange(WORD_BITS) & 1
            )
            text_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()[bitset_idx]
            first_anchors = np.searchsorted(anchors.positions, words.bounds)
            anchor_idx = first_anchors[text_idx] + bases[bitset_idx] + bit_positions
            positions, starts = (
                anchors.positions[anchor_idx],
                anchors.firsts[anchor_idx],
            )
            ends = anchors.lasts[anchor_idx] + self.min_words
            yield take_document_rows(
                batch,
                text_idx,
                position=positions - words.bounds[text_idx],
                seed=anchors.seeds[anchor_idx],
                n_salts=bitsets.field("n_salts").take(bitset_idx),
                n_before=positions - starts,
                context=[
                    codes[start:end].tobytes() for start, end in zip(starts, ends)
                ],
            )

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Return the start positions, ``first`` to ``last``, of windows repeated within a bucket.

        For salted seeds, each window's first occurrence in the bucket also gets a row with its
        ``content`` hash, so that it can be compared across buckets.
        """
        sort_columns = [*DOCUMENT_KEY, "position"]
        distinct = bucket.group_by(bucket.column_names, use_threads=False).aggregate([])
        suffixes = distinct.sort_by([(column, "ascending") for column in sort_columns])
        positions = suffixes["position"].to_numpy()
        n_before = suffixes["n_before"].to_numpy()
        contexts = suffixes["context"].to_pylist()
        is_salted = suffixes["n_salts"].to_numpy() > 1
        codes = np.frombuffer(b"".join(contexts), CODE)
        lengths = np.array([len(context) for context in contexts]) // CODE.itemsize
        seed_positions = offsets(lengths)[:-1] + n_before

        # Window flags by suffix and offset before its seed. Duplicates exclude the first occurrence.
        is_repeated, is_duplicate, is_salted_first = np.zeros(
            (3, len(contexts), self.min_words), bool
        )
        for offset, suffix_idx, class_ids in find_matching_windows(
            codes, lengths, n_before, self.min_words
        ):
            _, first_idx, inverse, counts = np.unique(
                class_ids, return_index=True, return_inverse=True, return_counts=True
            )
            is_repeated[suffix_idx, offset] = counts[inverse] > 1
            is_duplicate[suffix_idx, offset] = (
                suffix_idx != suffix_idx[first_idx[inverse]]
            )
            is_salted_first[suffix_idx[first_idx], offset] = is_salted[
                suffix_idx[first_idx]
            ]

        def to_window_ranges(flags: np.ndarray, removed: bool) -> pa.Table:
            # All windows of a suffix contain its seed, so together they cover one contiguous span.
            rows = np.flatnonzero(flags.any(axis=1))
            max_offsets = self.min_words - 1 - flags[rows, ::-1].argmax(axis=1)
            return take_document_rows(
                suffixes,
                rows,
                first=positions[rows] - max_offsets,
                last=positions[rows] - flags[rows].argmax(axis=1),
                removed=np.full(len(rows), removed),
                content=pa.nulls(len(rows), pa.int64()),
            )

        rows, seed_offsets = np.nonzero(is_salted_first)
        unresolved = take_document_rows(
            suffixes,
            rows,
            first=positions[rows] - seed_offsets,
            last=positions[rows] - seed_offsets,
            removed=pa.nulls(len(rows), pa.bool_()),
            content=window_hashes(
                codes, seed_positions[rows] - seed_offsets, self.min_words
            ),
        )
        resolved = [
            to_window_ranges(is_repeated & ~is_duplicate, False),
            to_window_ranges(is_duplicate, True),
        ]
        return pa.concat_tables([*resolved, unresolved])


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, seed_words: int = 10
) -> DataFrame:
    """Return one row per document containing a repeat, with its ``repeated`` and ``removed`` spans.

    Spans are sorted arrays of (``start``, ``end``) zero-based word offsets that neither overlap nor
    touch; ends are exclusive. Duplicate rows of one document do not count as repeats.
    ``seed_words`` affects only performance.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    search = _RepeatSearch(min_words, seed_words)
    texts = prepare_texts_for_arrow(docs)

    scanned = materialise(texts.mapInArrow(search.seeds, _SEEDS_SCHEMA), "seeds")
    anchors = scanned.where("seed is not null").select(*DOCUMENT_KEY, "number", "seed")
    n_salts = ceil(col("count") / SUFFIXES_PER_SALT).alias("n_salts")
    shared_seeds = (
        anchors.groupBy("seed").count().where("count > 1").select("seed", n_salts)
    )
    packed_ordinals = pack(
        join_findings(anchors, shared_seeds, keys=["seed"]),
        [*DOCUMENT_KEY, "n_salts"],
        "number",
    )
    bitsets = collect_list(struct("n_salts", "base", "bits")).alias("wanted")
    candidates = Dimension.computed(
        packed_ordinals.groupBy(*DOCUMENT_KEY).agg(bitsets),
        DOCUMENT_KEY,
        "wanted_suffixes",
        n_suffixes=zeroifnull(F.sum(total(transform("wanted.bits", bit_count)))),
    )

    n_buckets = max(
        candidates.measures["n_suffixes"] // SUFFIXES_PER_BUCKET + 1,
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    # Include the partition ID in the salt to also spread documents with many duplicate rows.
    salt = pmod(xxhash64(*DOCUMENT_KEY, "position", spark_partition_id()), "n_salts")
    suffixes = join_findings(texts, candidates).mapInArrow(
        search.suffixes, _SUFFIX_SCHEMA
    )
    bucketed = suffixes.withColumn("bucket", pmod(xxhash64("seed", salt), n_buckets))
    bucket_windows = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: search.repeats(bucket), _WINDOWS_SCHEMA
    )
    windows = union_by_name(
        [
            _resolve_across_buckets(materialise(bucket_windows, "windows")),
            scanned.where("seed is null"),
        ]
    )

    span = struct(col("first").alias("start"), (col("last") + min_words).alias("end"))
    return windows.groupBy(*DOCUMENT_KEY).agg(
        bind(collect_set(span), _merge_spans).alias("repeated"),
        bind(collect_set(when(col("removed"), span)), _merge_spans).alias("removed"),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 10
) -> DataFrame:
    """Return every row's deduplicated text, :func:`find_repeated_spans` spans and their word counts.

    The columns are ``doc_id``, ``n_repeated_words``, ``n_removed_words``, ``repeated``, ``removed``
    and ``text``. Whitespace following a removed span is removed with it. Texts with no removed
    spans, including null ones, are unchanged.
    """
    spans = join_findings(
        prepare_texts_for_arrow(docs),
        find_repeated_spans(docs, min_words, seed_words),
        "left",
    )
    filled = spans.withColumns(
        {c: coalesce(c, array()) for c in ("repeated", "removed")}
    )
    with_counts = filled.select(
        "doc_id",
        _count_span_words(col("repeated")).alias("n_repeated_words"),
        _count_span_words(col("removed")).alias("n_removed_words"),
        "repeated",
        "removed",
        "text",
    )
    return with_counts.mapInArrow(_remove_spans, with_counts.schema)


def _resolve_across_buckets(windows: DataFrame) -> DataFrame:
    """Resolve salted windows by comparing their first occurrences across buckets."""
    occurrence = document_sort_key("first")
    aggregates = {"earliest": F.min(occurrence), "latest": F.max(occurrence)}
    unresolved = with_group_totals(
        windows.where("removed is null"), ["content"], **aggregates
    )
    repeated = unresolved.where("earliest != latest")
    resolved = repeated.withColumn("removed", occurrence != col("earliest"))
    return windows.where("removed is not null").union(resolved.select(*windows.columns))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted separately, there is a gap wherever an end precedes the next start.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind(
        starts,
        lambda bound_starts: bind(
            ends, lambda bound_ends: merge(bound_starts, bound_ends)
        ),
    )


def _count_span_words(spans: Column) -> Column:
    return total(transform(spans, lambda span: span.end - span.start))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the ``removed`` spans from each ``text``."""
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans_by_row = {
            row: spans
            for row, spans in enumerate(batch["removed"].to_pylist())
            if spans
        }
        words = Words.of([texts[row] for row in spans_by_row])
        for i, (row, spans) in enumerate(spans_by_row.items()):
            word_starts = (
                words.starts[words.bounds[i] : words.bounds[i + 1]] - words.origins[i]
            )
            byte_offsets = np.append(word_starts, len(texts[row]))
            bounds = [
                0,
                *(
                    byte_offsets[span[field]]
                    for span in spans
                    for field in ("start", "end")
                ),
                None,
            ]
            texts[row] = b"".join(
                texts[row][a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
        deduplicated = pa.array(texts, pa.binary()).view(pa.string())
        yield batch.set_column(
            batch.schema.get_field_index("text"), "text", deduplicated
        )
