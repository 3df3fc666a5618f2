"""SimHash fingerprints of sliding windows, and an exact search within a Hamming radius."""

from __future__ import annotations

import numpy as np

from lossledger.llm.words import offsets, concat_ranges

N_BLOCKS = 4
_BLOCK = np.dtype(np.uint16)
_BLOCK_VALUES = 2**16


class WindowFingerprints:
    """Sliding-window SimHash: each bit is a majority vote over the window's feature hashes.

    Prefix sums of the 64 bits give the counts for a window of any size in one subtraction. Several
    counters are packed into a machine word. They overflow into each other, but that cancels in the
    subtraction as long as the window's own counts fit, so they are sized for the ``largest`` window.
    """

    def __init__(self, hashes: np.ndarray, largest: int) -> None:
        self._counter = np.min_scalar_type(largest)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8))
        packed = (
            bits.astype(self._counter, copy=False)
            .view(np.uint64)
            .reshape(len(hashes) + 1, -1)
        )
        self._running = np.cumsum(packed, axis=0, out=packed)

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` features."""
        counts = (self._running[size:] - self._running[:-size]).view(self._counter)
        return np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing, following Norouzi, Punjani and Fleet (2012).

    Fingerprints within Hamming distance ``radius`` are within a quarter of that in at least one of
    their four blocks. Each block has a lookup table that indexes a fingerprint under every block
    value within that smaller distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES).astype(_BLOCK)
        flip_masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        for block in _blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            postings = np.argsort(neighbours, kind="stable") // len(flip_masks)
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            dtype = np.min_scalar_type(len(fingerprints))
            table = (
                counts.astype(dtype),
                offsets(counts).astype(np.int32),
                postings.astype(dtype),
            )
            self._tables.append(table)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all distinct pairs within the radius."""
        pairs = []
        for block, (counts, starts, postings) in zip(_blocks(queries), self._tables):
            query_idx = np.flatnonzero(counts.take(block) > 0)
            values = block.take(query_idx)
            n_candidates = counts.take(values).astype(np.intp)
            candidate_idx = postings.take(
                concat_ranges(starts.take(values), n_candidates)
            )
            query_idx = np.repeat(query_idx, n_candidates)
            differences = queries.take(query_idx) ^ self._fingerprints.take(
                candidate_idx
            )
            matches = np.flatnonzero(np.bitwise_count(differences) <= self._radius)
            pairs.append(
                query_idx[matches] * len(self._fingerprints) + candidate_idx[matches]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(_BLOCK).reshape(-1, N_BLOCKS).T
