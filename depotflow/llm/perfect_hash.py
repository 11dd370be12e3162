"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

import itertools
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_DISPLACEMENTS_PER_ATTEMPT = 64


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys get arbitrary slots.

    Keys are hashed into buckets. In descending order of size, each bucket is assigned the first
    displacement that maps its keys to distinct free slots. Only the displacements are stored.
    """

    def __init__(self, keys: Sequence[bytes]):
        self._size = len(keys)
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash needs one or more keys, all with different hashes"
            )
        buckets = (hashes % self._size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=self._size)
        bucket_hashes = np.split(
            hashes[np.argsort(buckets)], np.cumsum(bucket_sizes)[:-1]
        )
        is_free = np.ones(self._size, bool)
        self._shifts = np.zeros(self._size, np.int32)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._shifts[bucket] = self._place(bucket_hashes[bucket], is_free)
        # Single-key buckets need no search: they store a free slot directly, encoded as a negative.
        self._shifts[bucket_sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = _hash_keys(keys)
        displacements = self._shifts[hashes % self._size]
        return np.where(
            displacements < 0, ~displacements, self._scatter(hashes, displacements)
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        for start in itertools.count(0, _DISPLACEMENTS_PER_ATTEMPT):
            displacements = np.arange(start, start + _DISPLACEMENTS_PER_ATTEMPT)
            slots = np.sort(self._scatter(hashes, displacements[:, None]))
            is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
                axis=1
            )
            if is_valid.any():
                is_free[slots[is_valid.argmax()]] = False
                return start + int(is_valid.argmax())

    def _scatter(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        # The odd multipliers come from the SplitMix64 generator.
        mixed = hashes + displacements.astype(np.uint64) * 0x9E3779B97F4A7C15
        mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
        return ((mixed >> 27) % self._size).astype(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
