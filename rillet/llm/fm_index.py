"""A compressed full-text index over numbers, searched from right to left for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, with one packed row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.digits = list(reversed(range(max(1, int(n_symbols - 1).bit_length()))))
        self.rows = []
        rest = symbols
        for digit in self.digits:
            ones = (rest >> digit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed))][:-1].astype(np.int32)
            self.rows.append((packed, before, len(ones) - int(ones.sum())))
            rest = np.r_[rest[~ones], rest[ones]]
        self.begins = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, (packed, before, zeros) in zip(self.digits, self.rows):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            places = np.where(symbols >> digit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair, how often the symbol occurs before the place."""
        return self._down(symbols, places) - self.begins[symbols]


class FMIndex:
    """Finds the longest stretches, up to ``longest`` symbols, that patterns share with indexed texts.

    Suffixes of all texts are sorted, and only the symbol before each (the
    Burrows-Wheeler transform) is kept, in a wavelet matrix.  A stretch is the
    range of suffixes that begin with it.  Putting a symbol in front takes one
    count at each end of the range; taking symbols off the end widens the range
    to neighbours with as long a common beginning.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, longest: int):
        """``owners`` gives a number to each text; the least one is found for a stretch of full length."""
        self.longest = longest
        self.alphabet = np.unique(np.concatenate(texts))
        # Each text ends with a symbol of its own, so no stretch crosses texts.
        parts = [x for k, t in enumerate(texts) for x in (np.searchsorted(self.alphabet, t) + len(texts), [k])]
        symbols = np.concatenate(parts).astype(np.int64)
        owner = np.repeat(owners, [len(t) + 1 for t in texts])
        order, common = self._sorted_suffixes(symbols)
        self.shift, n_symbols = len(texts), len(texts) + len(self.alphabet)
        self.size = len(symbols)
        self.matrix = WaveletMatrix(symbols[order - 1], n_symbols)
        self.before = np.searchsorted(symbols[order], np.arange(n_symbols))
        self.common = common
        place = np.arange(self.size, dtype=np.int32)
        self.first, self.last = np.zeros((2, longest + 1, self.size), np.int32)
        for n in range(longest + 1):
            new = common[:-1] < n
            new[0] = True
            self.first[n] = np.maximum.accumulate(np.where(new, place, 0))
            starts = np.flatnonzero(new)
            self.last[n] = np.repeat(np.r_[starts[1:], self.size], np.diff(np.r_[starts, self.size]))
        self.least = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.r_[starts, self.size]))

    def _sorted_suffixes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of all suffixes, and how many symbols, up to ``longest``, each has in common with the one before."""
        n, length, ranks, kept = len(symbols), 1, symbols, []
        while True:
            if length <= self.longest:
                kept.append((length, np.r_[ranks, np.full(length, -1)]))
            ahead = np.r_[ranks[length:] + 1, np.zeros(min(length, n), np.int64)]
            keys = ranks * (ranks.max() + 2) + ahead
            order = np.argsort(keys)
            new = np.r_[False, np.diff(keys[order]) != 0]
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(new)
            length *= 2
            if ranks[order[-1]] == n - 1:
                break
        one, other, common = order[1:].copy(), order[:-1].copy(), np.zeros(n + 1, np.int16)
        for length, ranks in reversed(kept):
            same = ranks[np.minimum(one, n)] == ranks[np.minimum(other, n)]
            one, other = one + length * same, other + length * same
            common[1:-1] += (length * same).astype(np.int16)
        return order, np.minimum(common, self.longest)

    def search(self, patterns: np.ndarray) -> np.ndarray:
        """For each place of each row, the least owner of the full-length stretch that begins there; -1 if none has it.

        Symbols that no text has may stand for padding.
        """
        at = np.minimum(np.searchsorted(self.alphabet, patterns), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == patterns, at + self.shift, -1)
        low, high, length = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size), np.zeros(len(patterns), np.int64)
        out = np.full(patterns.shape, -1, np.int64)
        for column in reversed(range(patterns.shape[1])):
            symbol = symbols[:, column]
            self._shorten(low, high, length, np.flatnonzero(length == self.longest), np.int64(self.longest - 1))
            unknown = np.flatnonzero(symbol < 0)
            low[unknown], high[unknown], length[unknown] = 0, self.size, 0
            rows = np.flatnonzero(symbol >= 0)
            while len(rows):
                wanted = symbol[rows]
                ends = self.matrix.rank(np.r_[wanted, wanted], np.r_[low[rows], high[rows]]) + np.r_[self.before[wanted], self.before[wanted]]
                new_low, new_high = np.split(ends, 2)
                fits = new_low < new_high
                done = rows[fits]
                low[done], high[done] = new_low[fits], new_high[fits]
                length[done] += 1
                rows = rows[~fits]
                self._shorten(low, high, length, rows, np.maximum(self.common[low[rows]], self.common[high[rows]]))
            whole = length == self.longest
            out[whole, column] = self.least[low[whole]]
        return out

    def _shorten(self, low: np.ndarray, high: np.ndarray, length: np.ndarray, rows: np.ndarray, to: np.ndarray) -> None:
        """Take symbols off the end of the stretches of ``rows``."""
        place = low[rows]
        low[rows], high[rows], length[rows] = self.first[to, place], self.last[to, place], to
