"""An FM-index over a sequence of word numbers, searched for many phrases at once.

The sequence is cut into runs by zeros.  Backward search narrows all phrases of
one length together, one word per step, with ranks from a wavelet tree over the
Burrows-Wheeler transform; places are located by walking to the nearest sampled
suffix position.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``tokens`` in sorted order.

    The last token must be zero.  Every zero counts as smaller than the zeros
    after it and than any word, so no comparison goes on past the end of a run.
    """
    n = len(tokens)
    zeros = tokens == 0
    rank = tokens.astype(np.int64) + int(zeros.sum())
    rank[zeros] = np.arange(int(zeros.sum()))
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (int(following.max()) + 1) + following
        order = np.argsort(key)
        ordered = key[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or width >= n:
            return order
        width *= 2


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(int(symbols.max()).bit_length(), 1))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~ones, out=before[1:])
            self.levels.append((bit, before, int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``end`` places."""
        start = np.zeros(len(end), np.int64)
        for bit, zeros_before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start_zeros, end_zeros = zeros_before[start], zeros_before[end]
            start = np.where(one, zeros + start - start_zeros, start_zeros)
            end = np.where(one, zeros + end - end_zeros, end_zeros)
        return end - start


class FMIndex:
    def __init__(self, tokens: np.ndarray):
        """Index ``tokens``: word numbers from 1, with zeros between runs and at the end."""
        order = suffix_order(tokens)
        self.transform = tokens[order - 1]
        self.tree = WaveletTree(self.transform)
        counts = np.bincount(tokens)
        self.smaller = np.concatenate(([0], np.cumsum(counts)))
        # Starts of runs are sampled too, so a walk never has to cross a zero.
        sampled = (order % SAMPLE_STEP == 0) | (self.transform == 0)
        self.sample_of = np.where(sampled, order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` (one per row, without zeros).

        Returns the row number of the phrase and the position of each occurrence.
        """
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), len(self.transform), np.int64)
        alive = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        for word in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, word]
            lo[alive] = self.smaller[symbol] + self.tree.rank(symbol, lo[alive])
            hi[alive] = self.smaller[symbol] + self.tree.rank(symbol, hi[alive])
            alive = alive[lo[alive] < hi[alive]]
        sizes = hi[alive] - lo[alive]
        offsets = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(alive, sizes), self.locate(np.repeat(lo[alive], sizes) + offsets)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows`` of the sorted order."""
        places = np.empty(len(rows), np.int64)
        open_, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            sample = self.sample_of[rows]
            done = sample >= 0
            places[open_[done]] = sample[done] + steps
            open_, rows = open_[~done], rows[~done]
            symbol = self.transform[rows]
            rows = self.smaller[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return places
