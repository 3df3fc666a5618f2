"""Vectorised word splitting and hashing for Arrow batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size to bound memory use per task.
SLICE_BYTES = 2**20

_SPACE = ord(" ")
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# SplitMix64 constants: the increment and the two multipliers.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """The words of several texts as flat arrays. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the joined texts; text ``i`` is at ``origins[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Split UTF-8 texts on ASCII whitespace and hash each word."""
        joined = b" ".join([b"", *texts, b" " * 8]).translate(_WHITESPACE_TO_SPACES)
        in_word = np.frombuffer(joined, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = 1 + offsets([len(text) + 1 for text in texts])
        hashes = _hash_words(joined, starts, ends - starts)
        return cls(
            hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def encode_lowercase_utf8(texts: pa.Array) -> list[bytes]:
    """Like :func:`encode_utf8`, with Unicode lowercasing. Texts must be valid UTF-8."""
    return encode_utf8(pc.utf8_lower(texts))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, n):
        hashes *= _STEP
        hashes += word_hashes[shift : shift + count]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte chunks. ``data`` must have 8 bytes of padding after its last word."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix64(content + remaining.astype(np.uint64) * _STEP)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offset = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    return hashes
