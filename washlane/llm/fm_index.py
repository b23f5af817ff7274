"""FM-index over a sequence of small integers, searched for many phrases at once.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet
matrix, whose ranks drive the backward search, and every ``SAMPLE``-th suffix
position, from which the others are found by walking back.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair)
        fresh = np.zeros(n, np.int64)
        fresh[1:] = np.cumsum(np.diff(pair[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if n == 0 or fresh[-1] == n - 1 or step >= n:
            return order
        step = min(2 * step, n)


class FMIndex:
    """Index of ``symbols`` (non-negative integers)."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # 0 ends the text and sorts first
        order = suffix_order(text)
        self.n = len(text)
        self.last = text[order - 1]
        self.first = np.zeros(int(text.max()) + 2, np.int64)
        self.first[1:] = np.cumsum(np.bincount(text))
        sampled = order % SAMPLE == 0
        self.sampled, self.sample_rank = sampled, np.cumsum(sampled) - 1
        self.samples = order[sampled]
        self.levels, level = [], self.last
        for shift in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (level >> shift) & 1
            before = np.zeros(self.n + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, self.n - int(before[-1])))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in the first ``upto`` places of the transform."""
        low, high = np.zeros_like(upto), upto
        for shift, before, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the sorted suffixes that start with each phrase, as [low, high).

        ``phrases`` has one row per phrase, filled up on the right.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[live, k].astype(np.int64) + 1
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            start = self.first[symbol]
            low[live], high[live] = start + self.rank(symbol, low[live]), start + self.rank(symbol, high[live])
        return low, high

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: each walks back until it meets a sampled one."""
        row, found = rows.astype(np.int64), np.zeros(len(rows), np.int64)
        live, steps = np.arange(len(rows)), 0
        while len(live):
            hit = self.sampled[row]
            found[live[hit]] = self.samples[self.sample_rank[row[hit]]] + steps
            live, row = live[~hit], row[~hit]
            symbol = self.last[row]
            row = self.first[symbol] + self.rank(symbol, row)
            steps += 1
        return found
