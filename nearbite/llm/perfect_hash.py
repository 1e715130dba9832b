"""A minimal perfect hash: distinct keys to the numbers 0 to n - 1, without storing the keys."""

from __future__ import annotations

import numpy as np

from .texts import mix

# Slots per key of a level; more slots need fewer levels.
SLOTS = 2


class PerfectHash:
    """Built level by level: keys alone in their slot are placed, the rest go on.

    A level keeps one bit per slot.  A key's number is how many set bits come
    before its own, over all levels.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            slots = SLOTS * len(keys) + 1
            at = self._slots(keys, len(self.levels), slots)
            alone = np.bincount(at, minlength=-(-slots // 64) * 64) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((slots, words, placed + np.append(0, ranks[:-1])))
            placed += int(ranks[-1])
            keys = keys[~alone[at]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        drawn = mix(keys ^ mix(np.array([level + 1], np.uint64)))
        return (drawn % np.uint64(slots)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that was not built in gets any number, or -1."""
        out = np.full(len(keys), -1)
        open_keys = np.arange(len(keys))
        for level, (slots, words, ranks) in enumerate(self.levels):
            if not len(open_keys):
                break
            at = self._slots(keys[open_keys], level, slots)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_keys[hit]] = (ranks[word] + before)[hit]
            open_keys = open_keys[~hit]
        return out
