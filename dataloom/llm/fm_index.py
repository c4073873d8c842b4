"""A compressed full-text index over word numbers: suffix order, Burrows-Wheeler transform, wavelet levels."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts zeros before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.ones = np.cumsum(counts) - counts

    def zeros(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return at - self.ones[word] - np.bitwise_count(self.words[word] & below)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the suffixes that start there; each end mark (0) differs from the others.

    Sorting by 1, 2, 4, ... symbols stops at ``depth``, which must exceed the distance between end marks.
    """
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
    step = 1
    while step < depth:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        _, rank = np.unique(rank * (len(text) + rank.max() + 2) + following, return_inverse=True)
        step *= 2
    order = np.empty(len(text), np.int64)
    order[rank] = np.arange(len(text))
    return order


class FmIndex:
    """Backward search over pieces of text, each closed by a 0; all pieces shorter than ``depth``."""

    def __init__(self, text: np.ndarray, depth: int = 128):
        order = suffix_order(text, depth)
        column = text[order - 1]
        symbols = int(text.max()) + 1
        counts = np.bincount(text, minlength=symbols)
        self.first = np.cumsum(counts) - counts
        self.levels: list[tuple[int, Bits, int]] = []
        for level in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (column >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), int((~ones).sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.origin = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))
        # The earliest text position among any stretch of suffixes, from minima over 1, 2, 4, ... of them.
        self.earliest = [order.astype(np.int32)]
        while (width := 1 << len(self.earliest)) <= len(text):
            below = self.earliest[-1]
            self.earliest.append(np.minimum(below[:-(width // 2)], below[width // 2:]))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            left = bits.zeros(at)
            at = np.where(symbol >> level & 1, zeros + at - left, left)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes that start with a string to those that start with ``symbol`` and that string."""
        both = self._descend(np.r_[symbol, symbol], np.r_[low, high])
        base = self.first[symbol] - self.origin[symbol]
        return base + both[:len(low)], base + both[len(low):]

    def earliest_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest text position among the suffixes from ``low`` to before ``high``; a huge one if there are none."""
        out = np.full(len(low), np.iinfo(np.int32).max)
        size = high - low
        for k, minima in enumerate(self.earliest):
            here = np.flatnonzero((size >> k) == 1)
            out[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << k)])
        return out


def earlier_runs(index: FmIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, own: np.ndarray,
                 size: int) -> list[np.ndarray]:
    """Stretches of at least ``size`` words that also start before text position ``own``.

    Every stretch ``starts`` to ``ends`` is read from its end, word by word, as
    long as the words read so far occur earlier. Where a match ends, the next
    one starts at the end of the last window not yet decided.
    """
    found = []
    lane = np.arange(len(starts))
    end, at = ends.copy(), ends.copy()
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text))
    while len(lane):
        new_low, new_high = index.extend(text[at - 1], low, high)
        occurs = index.earliest_in(new_low, new_high) < own[lane]
        low, high, at = np.where(occurs, new_low, low), np.where(occurs, new_high, high), at - occurs
        stop = ~occurs | (at == starts[lane])
        whole = stop & (end - at >= size)
        found.append(np.stack([lane[whole], at[whole], end[whole]]))
        # All windows from the match's start on are decided, or if it was too short, only the last one.
        end = np.where(stop, np.where(whole, at + size - 1, end - 1), end)
        at, low, high = np.where(stop, end, at), np.where(stop, 0, low), np.where(stop, len(text), high)
        going = end - starts[lane] >= size
        lane, end, at, low, high = (x[going] for x in (lane, end, at, low, high))
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3
