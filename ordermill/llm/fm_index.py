"""An FM-index over a run of small integers: finds phrases by backward search and tells where they stand.

Symbol 0 separates stretches of text; no phrase holds it.
"""

from __future__ import annotations

import numpy as np

# Every so many positions the place of a suffix is kept; others step back to one of them.
SAMPLE = 8


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Separators count as different, earlier ones first.

    Ranks of the first 1, 2, 4, ... symbols are doubled; only suffixes that
    still tie are sorted again.
    """
    n = len(text)
    separators = text == 0
    key = np.where(separators, np.cumsum(separators) - 1, text.astype(np.int64) + n)
    order = np.argsort(key, kind="stable")
    sorted_keys = key[order]
    starts = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    rank = np.empty(n, np.int64)
    # A rank is the place of the first suffix of its group, so groups split without touching others.
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    width = 1
    while True:
        single = starts & np.concatenate((starts[1:], [True]))
        tied = np.flatnonzero(~single)
        if not len(tied):
            return order
        own = order[tied]
        after = np.where(own + width < n, rank[np.minimum(own + width, n - 1)], -1)
        group = rank[own]
        by = np.lexsort((after, group))
        own, after, group = own[by], after[by], group[by]
        order[tied] = own
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
        starts[tied] = new
        rank[own] = np.maximum.accumulate(np.where(new, tied, 0))
        width *= 2


class WaveletMatrix:
    """Counts a symbol before any position with one look-up for each bit of the symbol."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        starts = np.zeros_like(ends)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + before[starts], starts - before[starts])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - starts

    def symbol_at(self, places: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(places)
        for bit, before, zeros in self.levels:
            one = before[places + 1] - before[places]
            symbols |= one.astype(places.dtype) << bit
            places = np.where(one == 1, zeros + before[places], places - before[places])
        return symbols


class FmIndex:
    """Index of ``text``, whose symbols are below ``2 ** bits``; it has to start with a separator."""

    def __init__(self, text: np.ndarray, bits: int) -> None:
        order = sort_suffixes(text)
        self.last = WaveletMatrix(text[order - 1], bits)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << bits))))
        # Steps back must not cross a separator, so the symbol after each is kept too.
        kept = (order % SAMPLE == 0) | (text[order - 1] == 0)
        self.kept_before = np.concatenate(([0], np.cumsum(kept)))
        self.places = order[kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [start, end) of the suffixes that begin with each phrase (rows of equal length)."""
        starts = np.zeros(len(phrases), np.int64)
        ends = np.full(len(phrases), self.size, np.int64)
        for symbols in phrases.T[::-1]:
            base = self.first[symbols]
            starts, ends = base + self.last.rank(symbols, starts), base + self.last.rank(symbols, ends)
        return starts, np.maximum(starts, ends)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest kept one."""
        places, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            kept = self.kept_before[rows + 1] > self.kept_before[rows]
            places[open_[kept]] = self.places[self.kept_before[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            symbols = self.last.symbol_at(rows)
            rows = self.first[symbols] + self.last.rank(symbols, rows)
            steps += 1
        return places
