"""An FM-index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of symbols as one bit vector per binary digit, which counts a symbol in any prefix."""

    def __init__(self, values: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        symbols, starts = np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (values >> shift) & 1 == 1
            padded = np.zeros(len(values) // 64 * 64 + 64, bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            level = (shift, words, before, int(len(ones) - ones.sum()))
            self.levels.append(level)
            starts = self._descend(level, symbols, starts)
            values = np.concatenate([values[~ones], values[ones]])
        self.starts = starts

    @staticmethod
    def _descend(level: tuple, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        shift, words, before, zeros = level
        block = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[block] + np.bitwise_count(words[block] & below)
        return np.where((symbols >> shift) & 1 == 1, zeros + ones, places - ones)

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        for level in self.levels:
            places = self._descend(level, symbols, places)
        return places - self.starts[symbols]


class RangeMinimum:
    """Smallest value of any range of an array, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.tables = [values]
        while 2 ** len(self.tables) <= len(values):
            half = 2 ** (len(self.tables) - 1)
            self.tables.append(np.minimum(self.tables[-1][:-half], self.tables[-1][half:]))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        out = np.empty(len(low), self.tables[0].dtype)
        size = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(size):
            at = size == k
            out[at] = np.minimum(self.tables[k][low[at]], self.tables[k][high[at] - 2**k])
        return out


class FmIndex:
    """Texts of words, sorted by their suffixes up to ``depth`` words, which serves patterns shorter than that.

    ``owners`` gives each text an id; a search can ask for the smallest id among its occurrences.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, depth: int = 64) -> None:
        self.lengths = np.array([len(t) for t in texts])
        self.begins = np.concatenate([[0], np.cumsum(self.lengths + 1)[:-1]])
        _, ranks = np.unique(np.concatenate(texts), return_inverse=True)
        self.symbols = np.zeros(int((self.lengths + 1).sum()), np.int64)  # 0 ends each text
        ended = np.zeros(len(self.symbols), bool)
        ended[self.begins + self.lengths] = True
        self.symbols[~ended] = ranks + 1
        _, self.owners = np.unique(owners, return_inverse=True)

        order = self._sort_suffixes(depth)
        n_symbols = int(self.symbols.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=n_symbols))[:-1]])
        self.before = WaveletMatrix(self.symbols[order - 1], n_symbols)
        self.lowest = RangeMinimum(np.repeat(self.owners, self.lengths + 1)[order].astype(np.int32))

    def _sort_suffixes(self, depth: int) -> np.ndarray:
        """Places in the order of their next ``depth`` words, by doubling the number of words compared."""
        rank, step = self.symbols, 1
        while step < depth:
            later = np.zeros_like(rank)
            later[:-step] = rank[step:]
            key = rank * (int(rank.max()) + 1) + later
            order = np.argsort(key)
            fresh = np.concatenate([[0], np.diff(key[order]) != 0])
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(fresh)
            step *= 2
        return order

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns that put one more word before the patterns of the given ranges."""
        both = self.smaller[np.tile(symbols, 2)] + self.before.count(np.tile(symbols, 2), np.concatenate([low, high]))
        return both[: len(low)], both[len(low) :]


def repeated_windows(index: FmIndex, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text, the words from its first to its last window that also stands in a text of a smaller id.

    Returns text numbers, first words and numbers of words. The windows of one text must overlap, so that those two
    windows cover all words between them. A window is matched backwards from its last word. A mismatch at a word rules
    out every later window that holds the same words, so the search for the first window continues behind it.
    """
    texts = np.flatnonzero(index.lengths >= length)
    first = _search(index, length, texts, np.zeros(len(texts), np.int64), forward=True)
    texts, first = texts[first >= 0], first[first >= 0]
    last = _search(index, length, texts, index.lengths[texts] - length, forward=False, until=first)
    return texts, first, last - first + length


def _search(index: FmIndex, length: int, texts: np.ndarray, start: np.ndarray, forward: bool, until: np.ndarray | None = None) -> np.ndarray:
    """First repeated window of each text from ``start`` on, or -1. Backwards, ``until`` is known to be repeated."""
    found = np.full(len(texts), -1)
    live = np.arange(len(texts))
    start = start.copy()
    size = len(index.symbols)
    place = start + length - 1
    low, high = np.zeros(len(texts), np.int64), np.full(len(texts), size)
    while len(live):
        if until is not None:
            known = start == until[live]
            found[live[known]] = start[known]
            live, start, place, low, high = (x[~known] for x in (live, start, place, low, high))
            if not len(live):
                break
        own = texts[live]
        low, high = index.extend(index.symbols[index.begins[own] + place], low, high)
        matched = index.lowest.of(low, high) < index.owners[own]
        done = matched & (place == start)
        found[live[done]] = start[done]
        start = np.where(matched, start, place + 1 if forward else start - 1)
        place = np.where(matched, place - 1, start + length - 1)
        low, high = np.where(matched, low, 0), np.where(matched, high, size)
        stay = ~done & (start + length <= index.lengths[own])
        live, start, place, low, high = (x[stay] for x in (live, start, place, low, high))
    return found
