"""A full-text index over word codes: suffix order, wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of `codes` in the order of the suffixes that start there.

    Code 0 separates stretches; every separator counts as a symbol of its own,
    smaller than all words and ordered by position, so no comparison runs past
    one. Sorting doubles the compared length per pass and touches only the
    suffixes that are still tied, so repeated texts cost a few extra passes
    over their own rows.
    """
    n = len(codes)
    bits = max(1, int(codes.max(initial=0)).bit_length())
    depth = min(62 // bits, 8, n)
    key, shifted, alive = np.zeros(n, np.int64), codes.astype(np.int64), np.ones(n, bool)
    for k in range(depth):
        symbol = np.zeros(n, np.int64)
        symbol[: n - k] = shifted[k:]
        symbol[~alive] = 0
        alive &= symbol > 0
        key = (key << bits) | symbol
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    fresh = np.ones(n, bool)  # a row that starts a group of still equal suffixes
    fresh[1:] = (sorted_key[1:] != sorted_key[:-1]) | ~alive[order[1:]]
    rows = np.arange(n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, rows, 0))
    while True:
        last = np.append(fresh[1:], True)
        tied = np.flatnonzero(~(fresh & last))
        if not len(tied):
            return order
        at = order[tied]
        group, ahead = rank[at], rank[np.minimum(at + depth, n)] + 1
        by = np.argsort(group * (n + 1) + ahead, kind="stable")
        order[tied] = at[by]
        group, ahead = group[by], ahead[by]
        fresh[tied[1:]] = (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        depth *= 2


class WaveletRanks:
    """Counts of a symbol before a position, by one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        rows = symbols
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = ((rows >> bit) & 1).astype(bool)
            before = np.zeros(len(rows) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(rows) - int(before[-1])))
            rows = np.concatenate([rows[~ones], rows[ones]])
        self.first = np.zeros(n_symbols, np.int64)
        self.first = self.rank(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How many of each `symbol` stand before each position `before`."""
        at = before
        for bit, ones, zeros in self.levels:
            up = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + up, at - up)
        return at - self.first[symbol]


class FmIndex:
    """Finds phrases in a sequence of word codes, where 0 separates stretches.

    Phrases are matched backwards, each word narrowing the range of suffixes
    that start with the rest of the phrase. Positions are kept for every
    eighth place and for each start of a stretch; others are found by stepping
    back through the text.
    """

    def __init__(self, codes: np.ndarray, n_codes: int):
        codes = np.append(codes, 0)
        order = suffix_order(codes)
        n = len(codes)
        before = codes[order - 1]
        self.ranks = WaveletRanks(before, n_codes)
        counts = np.bincount(codes, minlength=n_codes)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.n_sampled = np.zeros(n + 1, np.int32)
        np.cumsum(sampled, out=self.n_sampled[1:])
        self.positions = order[sampled]
        self.before = before

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (row of `phrases`, aligned to the right)."""
        width = phrases.shape[1]
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        live = np.arange(len(phrases))
        for k in range(width):
            live = live[(lengths[live] > k) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = phrases[live, width - 1 - k]
            base = self.starts[symbol]
            low[live] = base + self.ranks.rank(symbol, low[live])
            high[live] = base + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        out, steps = np.empty(len(rows), np.int64), 0
        which, at = np.arange(len(rows)), rows
        while len(which):
            known = self.n_sampled[at + 1] > self.n_sampled[at]
            out[which[known]] = self.positions[self.n_sampled[at[known]]] + steps
            which, at = which[~known], at[~known]
            symbol = self.before[at]
            at = self.starts[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return out
