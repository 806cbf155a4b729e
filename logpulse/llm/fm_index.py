"""A compressed full-text index over words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Counts a pattern's occurrences in a text, from the pattern's last symbol to its first.

    The text ends with symbol 0, which no pattern holds. Suffixes are ordered by their first ``reach`` symbols at least, so patterns
    of up to that many are exact.
    """

    def __init__(self, text: np.ndarray, reach: int):
        n, symbols = len(text), int(text.max(initial=0)) + 1
        rank, size = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while size < reach:
            later = np.zeros(n, np.int64)
            later[: n - size] = rank[size:] + 1
            key = rank * (n + symbols + 1) + later
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            size *= 2
            if rank[order[-1]] == n - 1:
                break
        column = text[order - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(symbols + 1))
        self.bits = max(1, (symbols - 1).bit_length())
        self.levels, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(BitVector(ones))
            self.zeros.append(int(n - ones.sum()))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        runs = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
        self.start = np.zeros(symbols, np.int64)
        self.start[column[runs]] = runs

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns that get one more symbol in front."""
        place = np.concatenate([low, high])
        both = np.concatenate([symbol, symbol])
        for level, zeros, bit in zip(self.levels, self.zeros, range(self.bits - 1, -1, -1), strict=True):
            ones = level.ones(place)
            place = np.where((both >> bit) & 1 == 1, zeros + ones, place - ones)
        place += (self.first[:-1] - self.start)[both]
        return place[: len(low)], place[len(low) :]


def repeated_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Which places of ``text`` lie in a stretch of ``least`` symbols that occurs twice.

    Matching statistics of the stretches [start, end): from each end, the
    longest match that also occurs elsewhere is found by backward search. All
    stretches are searched side by side.
    """
    reach = 2 * least
    index = FmIndex(text, reach)
    edge = np.zeros(len(text) + 1, np.int64)
    begin, end = starts.copy(), ends - 1
    live = end - begin + 1 >= least
    begin, end = begin[live], end[live]
    at = end.copy()
    low, high = index.first[text[at]], index.first[text[at] + 1]
    while len(begin):
        # ``at`` is the first place of a match that occurs at least twice, if its range holds two.
        unique = high - low < 2
        length = end - at + 1 - unique
        over = unique | (at == begin) | (length == reach)
        found = over & (length >= least)
        first = end - length + 1
        np.add.at(edge, first[found], 1)
        np.add.at(edge, end[found] + 1, -1)
        # After a match, the next window to try starts just before it; else it ends one place earlier.
        end = np.where(over, np.where(found, first + least - 2, end - 1), end)
        keep = (end - begin + 1 >= least) & ~(over & (at == begin) & ~unique)
        begin, end, at, low, high, over = (a[keep] for a in (begin, end, at, low, high, over))
        at = np.where(over, end, at - 1)
        low, high = np.where(over, 0, low), np.where(over, len(text), high)
        low, high = index.extend(text[at], low, high)
    return np.cumsum(edge[:-1]) > 0
