"""A minimal perfect hash from byte strings to their numbers.

Keys are dealt to small buckets; for every bucket a displacement is searched
that sends its keys to free slots, the fullest buckets first. As many slots
as keys are used. A lookup reads one displacement and one slot, and compares
the key there, so strings outside the set are told apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEYS_PER_BUCKET = 4


def _hashes(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def _slots(hashes: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    h = hashes ^ (displacement * _STEP)
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return (h ^ (h >> np.uint64(29))) % np.uint64(size)


class PerfectHash:
    def __init__(self, keys: Sequence[bytes]):
        """``keys`` are distinct; key i is found as i."""
        self.size = len(keys)
        hashes = _hashes(keys)
        self.displacements = np.zeros(self.size // _KEYS_PER_BUCKET + 1, dtype=np.uint64)
        buckets = hashes % np.uint64(len(self.displacements))
        order = np.argsort(buckets, kind="stable")
        numbers, firsts, counts = np.unique(buckets[order], return_index=True, return_counts=True)
        numbers_at = np.zeros(self.size, dtype=np.int64)
        free = np.ones(self.size, dtype=bool)
        for k in np.argsort(-counts, kind="stable"):
            own = order[firsts[k]:firsts[k] + counts[k]]
            tried = 0
            while True:
                steps = np.arange(tried, tried + 512, dtype=np.uint64)
                slots = np.sort(_slots(hashes[own][None, :], steps[:, None], self.size), axis=1)
                good = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if good.any():
                    break
                tried += 512
            found = steps[good.argmax()][None]
            self.displacements[numbers[k]] = found[0]
            taken = _slots(hashes[own], found, self.size)
            free[taken] = False
            numbers_at[taken] = own
        self.numbers = numbers_at
        self.keys = [keys[i] for i in numbers_at]

    def find(self, keys: Sequence[bytes]) -> list[int]:
        """The number of each key, -1 for strings outside the set."""
        if not self.size or not keys:
            return [-1] * len(keys)
        hashes = _hashes(keys)
        slots = _slots(hashes, self.displacements[hashes % np.uint64(len(self.displacements))], self.size)
        return [number if self.keys[slot] == key else -1
                for key, slot, number in zip(keys, slots.tolist(), self.numbers[slots].tolist())]
