"""A cuckoo filter: a set of 64-bit hashes that allows false positives and supports deletion.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom".
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
INITIAL_LOAD = 0.8

_EMPTY = 0


@dataclass(frozen=True)
class CuckooFilter:
    """Stores 16-bit fingerprints in 2**n buckets. The false positive rate is about 1 in 10,000."""

    buckets: np.ndarray

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from the given hashes, with spare capacity."""
        n_buckets = 1 << int(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD).bit_length()
        while not (
            cuckoo := cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, indices = self._places(hashes)
        slots = np.hstack(
            [self.buckets[indices], self.buckets[self._other(indices, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new hashes. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        fingerprints, indices = self._places(hashes)
        return all(
            self._insert(*entry, rng)
            for entry in zip(fingerprints.tolist(), indices.tolist())
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash can cause false negatives."""
        fingerprints, indices = self._places(hashes)
        for fingerprint, bucket in zip(fingerprints.tolist(), indices.tolist()):
            if not self._replace(bucket, fingerprint, _EMPTY):
                self._replace(self._other(bucket, fingerprint), fingerprint, _EMPTY)

    def _insert(self, fingerprint: int, bucket: int, rng: random.Random) -> bool:
        if self._replace(bucket, _EMPTY, fingerprint):
            return True
        for _ in range(MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.buckets[bucket, slot] = (
                int(self.buckets[bucket, slot]),
                fingerprint,
            )
        return False

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's fingerprint (never ``_EMPTY``) and primary bucket index."""
        fingerprints = (hashes >> np.uint64(48)).astype(np.int64) % (2**16 - 1) + 1
        return fingerprints, (hashes % np.uint64(len(self.buckets))).astype(np.int64)

    def _other(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the alternate bucket. The mapping is symmetric, so relocation needs no full hash."""
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % len(self.buckets)
