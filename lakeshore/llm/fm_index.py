"""A full-text index over a sequence of integer symbols: count and locate phrases by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        following = np.full(len(rank), -1, np.int64)
        following[:-width or None] = rank[width:] if width < len(rank) else -1
        key = rank * (len(rank) + 1) + following + 1
        order = np.argsort(key, kind="stable")
        step = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(step)])
        if step.all():
            return order
        width *= 2


class WaveletTree:
    """Occurrence counts of a symbol in any prefix, one bit plane per level with all zeros moved before all ones."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        self.n_bits = max(1, int(symbols.max(initial=0)).bit_length())
        for shift in range(self.n_bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            self.levels.append((shift, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``, element by element."""
        begin = np.zeros_like(end)
        for shift, ones, n_zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            begin = np.where(one, n_zeros + ones[begin], begin - ones[begin])
            end = np.where(one, n_zeros + ones[end], end - ones[end])
        return end - begin


class FmIndex:
    """Index of ``symbols`` (positive integers).

    Keeps the last column of the sorted rotations in a wavelet tree and every
    ``sample``-th text position, enough to count and to locate any phrase.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0).astype(np.int64)  # 0 ends the text and sorts first
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        sampled = order % sample == 0
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def rows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Half-open row range of each phrase (one per line of a matrix); empty where it doesn't occur."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            known = symbol < len(self.first_row) - 1
            symbol = np.where(known, symbol, 0)
            low = self.first_row[symbol] + self.tree.rank(symbol, low)
            high = np.where(known, self.first_row[symbol] + self.tree.rank(symbol, high), low)
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence in the row ranges."""
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        position, steps = np.full(len(row), -1, np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            at = row[open_]
            found = self.sampled_before[at + 1] > self.sampled_before[at]
            position[open_[found]] = self.samples[self.sampled_before[at[found]]] + steps
            open_, at = open_[~found], at[~found]
            row[open_] = self.first_row[self.last[at]] + self.tree.rank(self.last[at], at)
            steps += 1
        return phrase, position
