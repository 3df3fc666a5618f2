"""Word-level sparse suffix arrays: suffix sampling and repeat detection.

A *window* is a span of the minimum length that counts as a repeat. Its *seed* is its minimizer, the
word n-gram with the smallest hash, so equal windows have the same seed at the same offset. Only
the suffixes that start at a seed are sampled, each with the words that its windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lossledger.llm.words import (
    Words,
    ngram_hashes,
    offsets,
    concat_ranges,
    run_starts,
    mix64,
)

# Words are compared as odd 32-bit codes, which reserves 0 for padding.
CODE = np.dtype("<u4")


@dataclass(frozen=True)
class Anchors:
    """Word ``positions`` of sampled suffixes, each the seed of windows ``firsts`` to ``lasts``."""

    positions: np.ndarray
    seeds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, seed_words: int) -> Anchors:
        hashes = ngram_hashes(words.hashes, seed_words)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        seed_idx = sliding_argmin(hashes, window - seed_words + 1)[starts]
        runs = run_starts(seed_idx)
        lasts = starts[runs] + np.diff(runs, append=len(starts)) - 1
        return cls(
            seed_idx[runs], hashes[seed_idx[runs]].view(np.int64), starts[runs], lasts
        )

    def originals(self, words: Words, window: int) -> np.ndarray:
        """Map each suffix to the index of the first suffix in its text with identical windows."""
        text_idx = words.text_of(self.positions)
        originals = np.arange(len(self.positions))
        _, seed_groups, counts = np.unique(
            self.seeds ^ text_idx, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(counts[seed_groups] > 1)
        n_windows = self.lasts[candidates] - self.firsts[candidates] + 1
        hashes = window_hashes(
            word_codes(words), concat_ranges(self.firsts[candidates], n_windows), window
        )
        content_hashes = (
            np.add.reduceat(hashes, offsets(n_windows)[:-1]) ^ text_idx[candidates]
        )
        _, first_idx, inverse = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        originals[candidates] = candidates[first_idx[inverse]]
        return originals


def word_codes(words: Words) -> np.ndarray:
    return words.hashes.astype(CODE) | 1


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` values. Each pass doubles the covered width."""
    minima = values
    indices = np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        right_is_smaller = minima[step:] < minima[:-step]
        indices = indices[:-step] + right_is_smaller * (
            indices[step:] - indices[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return indices


@dataclass(frozen=True)
class SuffixArray:
    """The sort ``order`` of rows of codes, and their longest common prefix (LCP) array ``common``."""

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> SuffixArray:
        order = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
        ordered = rows[order]
        is_match = (ordered[1:] == ordered[:-1]) & (ordered[1:] != 0)
        return cls(
            order, np.append(0, np.logical_and.accumulate(is_match, axis=1).sum(axis=1))
        )

    def classes(self, length: int) -> np.ndarray:
        """Return a class ID per row, shared by rows that start with the same ``length`` codes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def find_matching_windows(
    codes: np.ndarray, lengths: np.ndarray, n_before: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Match suffixes whose contexts, of the given ``lengths``, are concatenated in ``codes``.

    Sorts both the suffixes and their reversed left contexts. Neighbours in the two sort orders show
    how far matches extend to the right and to the left. For each offset before the seed, yields the
    offset, the indices of the suffixes that have a window starting there, and a class ID for each.
    Class IDs are equal if and only if the windows are.
    """
    seed_positions = offsets(lengths)[:-1] + n_before
    n_after = lengths - n_before
    steps = np.arange(window)

    def take_padded(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return codes.take(indices, mode="clip") * (steps < counts[:, None])

    forward = SuffixArray.of(take_padded(seed_positions[:, None] + steps, n_after))
    backward = SuffixArray.of(
        take_padded(seed_positions[:, None] - 1 - steps, n_before)
    )
    for offset in range(n_before.max() + 1):
        suffix_idx = np.flatnonzero((n_before >= offset) & (n_after >= window - offset))
        left = backward.classes(offset)[suffix_idx]
        right = forward.classes(window - offset)[suffix_idx]
        yield offset, suffix_idx, left * (len(lengths) + 1) + right


def window_hashes(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(window):
        hashes = mix64(hashes + codes[starts + step])
    return hashes.view(np.int64)
