"""A vectorized cuckoo filter (Fan et al., 2014) for arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from marquee.llm.blocks import splitmix64

SLOTS_PER_BUCKET = 4
_FINGERPRINT_DTYPE = np.dtype("<u2")
_MAX_KICKS = 200
_INITIAL_LOAD_FACTOR = 0.8


class CuckooFilter:
    """A probabilistic set with two bytes per key and a false positive rate of about 1 in 10,000.

    Each key's fingerprint is stored in one of two buckets. Either bucket can be derived from the
    other and the fingerprint, so fingerprints can be relocated and deleted without their keys.
    """

    def __init__(self, n_buckets: int = 1):
        self._nests = np.zeros((n_buckets, SLOTS_PER_BUCKET), _FINGERPRINT_DTYPE)

    @classmethod
    def holding(
        cls, keys: np.ndarray, min_capacity: int = SLOTS_PER_BUCKET
    ) -> CuckooFilter:
        """Build the smallest filter that fits these distinct keys in at least ``min_capacity`` slots."""
        n_buckets = 1
        while n_buckets * SLOTS_PER_BUCKET < max(
            min_capacity, len(keys) / _INITIAL_LOAD_FACTOR
        ):
            n_buckets *= 2
        while not (cuckoo_filter := cls(n_buckets)).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        restored = cls()
        restored._nests = (
            np.frombuffer(data, _FINGERPRINT_DTYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        return restored

    def to_bytes(self) -> bytes:
        return self._nests.tobytes()

    @property
    def capacity(self) -> int:
        return self._nests.size

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may have been inserted."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._nests[buckets], self._nests[self._other(fingerprints, buckets)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert new, distinct keys. Return False on overflow, which loses keys and invalidates the filter."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._nests[unique_buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(unique_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[first_idx], self._nests[unique_buckets, slots] = (
                self._nests[unique_buckets, slots],
                fingerprints[first_idx],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(fingerprints, buckets)[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete distinct, previously inserted keys. Any other key may remove a colliding entry."""
        fingerprints, buckets = self._locate(keys)
        missing = self._clear(fingerprints, buckets)
        self._clear(fingerprints[missing], self._other(fingerprints, buckets)[missing])

    def _clear(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Remove one copy of each fingerprint from its bucket. Return a mask of those not found."""
        missing = np.zeros(len(fingerprints), bool)
        pending = np.arange(len(fingerprints))
        while len(pending):
            unique_buckets, first_idx = np.unique(buckets[pending], return_index=True)
            matches = (
                self._nests[unique_buckets] == fingerprints[pending[first_idx], None]
            )
            found = matches.any(axis=1)
            self._nests[unique_buckets[found], matches.argmax(axis=1)[found]] = 0
            missing[pending[first_idx]] = ~found
            pending = np.delete(pending, first_idx)
        return missing

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys.astype(np.uint64))
        fingerprints = np.maximum(hashes >> 48, 1).astype(_FINGERPRINT_DTYPE)
        return fingerprints, (hashes % len(self._nests)).astype(np.int64)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (
            splitmix64(fingerprints.astype(np.uint64)) % len(self._nests)
        ).astype(np.int64)
