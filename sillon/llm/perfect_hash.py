"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009. Keys are hashed into small buckets.
In descending order of size, each bucket is assigned the first displacement that maps all its keys to free slots.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TRIALS = 64


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. ``keys`` stores them in slot order."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no two alike")
        self.size = len(keys)
        self.displacements = np.zeros(self.size, np.uint32)
        buckets = defaultdict(list)
        for index, bucket in enumerate((hashes % self.size).tolist()):
            buckets[bucket].append(index)
        is_free = np.ones(self.size, bool)
        for bucket, key_indices in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self.displacements[bucket] = self._place(hashes[key_indices], is_free)
        self.keys = pa.array(keys, pa.binary()).take(np.argsort(self._slots(hashes)))

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (
            (hashes ^ displacements * _ODD_MULTIPLIER) * _ODD_MULTIPLIER
            >> np.uint64(32)
        ) % self.size

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Reserve free slots for one bucket and return the displacement that maps its keys to them."""
        for start in count(0, _TRIALS):
            candidate_slots = self._displaced(
                hashes, np.arange(start, start + _TRIALS, dtype=np.uint64)[:, None]
            )
            for trial in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(candidate_slots[trial].tolist())) == len(hashes):
                    is_free[candidate_slots[trial]] = False
                    return start + trial

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return self._displaced(hashes, self.displacements[hashes % self.size]).astype(
            np.int64
        )

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        slots = self._slots(_hash_keys(strings))
        return np.where(
            pc.equal(self.keys.take(slots), pa.array(strings, pa.binary())), slots, -1
        )
