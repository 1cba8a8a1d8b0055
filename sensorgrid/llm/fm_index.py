"""FM-index over one shard of numbered words: find and locate many phrases at once.

The shard is a flat array of word numbers in which 0 separates texts.  Its
suffixes are sorted, the word before each suffix goes into a wavelet matrix,
and phrases are searched backwards, one word a step, by rank queries on it.
All phrases move together, so a step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    The last symbol must be a separator.  A separator stands below every word
    and below each later separator, so texts never run into one another.
    """
    n = len(symbols)
    apart = symbols == 0
    keys = np.where(apart, np.cumsum(apart), symbols.astype(np.int64) + n)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    rank = np.empty(n, np.int64)
    slots = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), slots, 0))
    reach = 1
    while True:
        found = rank[order]
        same = found[1:] == found[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            return order
        starts = order[tied]
        keys = rank[starts] * n + rank[starts + reach]
        within = np.argsort(keys, kind="stable")
        starts, keys = starts[within], keys[within]
        order[tied] = starts
        fresh = np.append(True, keys[1:] != keys[:-1])
        rank[starts] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        reach *= 2


class BitVector:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.blocks = packed.view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block, rest = at >> 6, (at & 63).astype(np.uint64)
        low = self.blocks[block] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.before[block] + np.bitwise_count(low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """Symbols stored bit by bit, highest bit first, for rank and access queries."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(largest + 1)
        self.first = self._sink(every, np.zeros(largest + 1, np.int64))

    def _sink(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        return self._sink(symbol, at) - self.first[symbol]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and its rank there."""
        symbol = np.zeros(len(at), np.int64)
        for _, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.ones(at)
            at = np.where(one, zeros + ones, at - ones)
            symbol = symbol * 2 + one
        return symbol, at - self.first[symbol]


class FMIndex:
    """Phrase search over ``symbols``, which end in a separator (0)."""

    def __init__(self, symbols: np.ndarray, largest: int, sample_every: int = 16):
        suffixes = sorted_suffixes(symbols)
        before = symbols[suffixes - 1].astype(np.int64)
        self.words = WaveletMatrix(before, largest)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=largest + 1)))
        sampled = (suffixes % sample_every == 0) | (before == 0)
        self.sampled, self.positions = BitVector(sampled), suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases`` (all of one length)."""
        low, high = self.smaller[phrases[:, -1]], self.smaller[phrases[:, -1] + 1]
        for step in range(phrases.shape[1] - 2, -1, -1):
            live = np.flatnonzero(low < high)
            word = phrases[live, step]
            low[live] = self.smaller[word] + self.words.rank(word, low[live])
            high[live] = self.smaller[word] + self.words.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one, then add the steps taken."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled.get(rows)
            found[open_[known]] = self.positions[self.sampled.ones(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            word, rank = self.words.access(rows)
            rows, steps = self.smaller[word] + rank, steps + 1
        return found
