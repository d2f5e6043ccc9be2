"""A minimal perfect hash: distinct keys to the numbers from 0, without storing the keys."""

from __future__ import annotations

import numpy as np

from rollcall.llm.words import mix


class PerfectHash:
    """Each level is a bit vector in which a key sets the bit that its hash chooses.

    Keys that are alone at their bit stay on that level; the others go on to the next one. The number of a key is the
    number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels  # 64 bits per number
        counts = [np.cumsum(np.bitwise_count(bits), dtype=np.int64) for bits in levels]
        before = np.cumsum([0, *(int(c[-1]) for c in counts)])
        self.before = [c - np.bitwise_count(bits) + b for c, bits, b in zip(counts, levels, before, strict=False)]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
        return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(n_words * 64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            n_words = len(keys) // 32 + 1  # about two bits a key
            chosen = cls._bits(keys, len(levels), n_words)
            alone = np.bincount(chosen.astype(np.int64), minlength=n_words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[chosen]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of keys; a key that was not among those of ``build`` gives -1 or the number of another key."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            chosen = self._bits(keys[left], level, len(bits))
            word, bit = (chosen >> np.uint64(6)).astype(np.int64), chosen & np.uint64(63)
            here = (bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = (before[word] + below)[here]
            left = left[~here]
        return out
