"""A minimal perfect hash of a set of integers: n keys get the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit hashes of unsigned 64-bit keys, different at each level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Keys that share their place with no other key set a bit there; the others go on to a
    further, smaller level.  The number of a key counts the bits before its own.  The keys lie
    in the order of their numbers, so that `find` can tell strangers apart."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        self.levels: list[tuple[int, int]] = []
        words, left, begin = [np.zeros(0, np.uint64)], keys, 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = (_mixed(left, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.levels.append((begin, size))
            begin += size
            left = left[~alone[place]]
        self.bits = np.concatenate(words)
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)
        self.keys = np.zeros(0, np.uint64)
        numbers = self._numbers(keys)
        self.keys = np.empty_like(keys)
        self.keys[numbers] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """A number for each key; -1 for some that are not in the set, any number for others."""
        numbers = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (begin, size) in enumerate(self.levels):
            place = begin + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = place >> 6, np.uint64(1) << (place & 63).astype(np.uint64)
            here = (self.bits[word] & bit) != 0
            lower = self.bits[word[here]] & (bit[here] - np.uint64(1))
            numbers[left[here]] = self.before[word[here]] + np.bitwise_count(lower)
            left = left[~here]
            if not len(left):
                break
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the set."""
        keys = keys.astype(np.uint64)
        if not len(self):
            return np.full(len(keys), -1, np.int64)
        numbers = self._numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys), numbers, -1)
