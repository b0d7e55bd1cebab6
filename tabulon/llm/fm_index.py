"""An FM-index over integer symbols in NumPy: many phrases are searched and located at once."""

from __future__ import annotations

import numpy as np


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable ascending order of non-negative keys; keys and places are sorted as one number where they fit."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits < 64:
        return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by prefix doubling over those that are still tied."""
    n, step = len(text), 1
    order = _order(text.astype(np.int64))
    rank, slots, starts = np.empty(n, np.int64), np.arange(n), np.r_[True, np.diff(text[order]) != 0]
    while True:
        tied = order[slots]
        rank[tied] = np.maximum.accumulate(np.where(starts, slots, 0))  # the first slot of each group of equals
        slots = slots[~(starts & np.r_[starts[1:], True])]
        if not len(slots):
            return order
        tied = order[slots]
        after = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
        keys = rank[tied] * (n + 1) + after
        new = _order(keys)
        order[slots], starts, step = tied[new], np.r_[True, np.diff(keys[new]) != 0], 2 * step


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FMIndex:
    """``text`` holds positive symbols below ``symbols``. Every ``every``-th position is kept to locate what is found."""

    def __init__(self, text: np.ndarray, symbols: int, every: int = 16):
        text = np.r_[text.astype(np.int64), 0]
        suffixes = suffix_array(text)
        last = text[suffixes - 1]  # the symbol before each suffix
        self.size, self.levels = len(text), []
        for level in reversed(range(symbols.bit_length())):  # a wavelet tree, level by level
            one = (last >> level & 1).astype(bool)
            self.levels.append((level, Bits(one), len(one) - int(one.sum())))
            last = np.concatenate((last[~one], last[one]))
        known = np.arange(symbols)
        smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))][:symbols]
        self.shift = smaller - self._place(known, np.zeros(symbols, np.int64))
        kept = suffixes % every == 0
        self.kept, self.positions = Bits(kept), suffixes[kept]

    def _place(self, symbol, at):
        for level, ones, zeros in self.levels:
            one = ones.ones(at)
            at = np.where(symbol >> level & 1, zeros + one, at - one)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end rows of the suffixes that start with each phrase, a row of ``phrases``, from its end backwards."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[alive]
            low[alive] = self.shift[symbol] + self._place(symbol, low[alive])
            high[alive] = self.shift[symbol] + self._place(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix row: walk back to the nearest kept position."""
        found, waiting, steps, rows = np.empty(len(rows), np.int64), np.arange(len(rows)), 0, rows.copy()
        while len(waiting):
            kept = self.kept.get(rows)
            found[waiting[kept]] = self.positions[self.kept.ones(rows[kept])] + steps
            waiting, rows, steps = waiting[~kept], rows[~kept], steps + 1
            symbol = np.zeros(len(rows), np.int64)
            for level, ones, zeros in self.levels:
                one, before = ones.get(rows), ones.ones(rows)
                symbol |= one.astype(np.int64) << level
                rows = np.where(one, zeros + before, rows - before)
            rows = self.shift[symbol] + rows
        return found
