"""Word positions and hashes of many texts at once, as array operations on their UTF-8 bytes.

A text column arrives in a task as one Arrow buffer. Finding words and hashing
words, lines or runs of words works on that whole buffer, so a text costs a few
nanoseconds a byte and needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled alone, as a whole. The arrays
# over a block take up to a hundred times its size, and a Python worker keeps that memory.
BLOCK_BYTES = 256 << 10

# Words are parted by the space and the bytes 9 to 13 (tab to carriage return).
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # a later byte of one character

BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown as texts need them."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            with np.errstate(over="ignore"):
                self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b, np.uint64)])
                                      for b in self.bases)
        return self.up[:n], self.down[:n]


POWERS, WORD_POWERS = Powers(BASE), Powers(0xD1342543DE82EF95)


def sums_before(values: np.ndarray) -> np.ndarray:
    """Prefix sums with a leading 0; unsigned values wrap around."""
    out = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=out[1:])
    return out


class TextBlock:
    """Some whole texts as one array of bytes; ``offsets`` says where each starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions at which words start and end."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        space = IS_SPACE[self.data]
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """The number of words before each text, and before the end."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _hash_sums(self) -> np.ndarray:
        return sums_before(_BYTE_VALUES[self.data] * POWERS.upto(len(self.data) + 1)[0][:-1])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        return mixed((self._hash_sums[ends] - self._hash_sums[starts]) * POWERS.upto(len(self.data) + 1)[1][starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` consecutive words of one text."""
        n = len(self.word_hashes)
        up, down = WORD_POWERS.upto(n + 1)
        sums = sums_before(self.word_hashes * up[:n])
        text = self.text_of_words
        at = np.arange(max(0, n - size + 1))
        at = at[text[at] == text[at + size - 1]]
        return at, mixed((sums[at + size] - sums[at]) * down[at])

    @cached_property
    def text_of_words(self) -> np.ndarray:
        """The text to which each word belongs."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum values given per byte over each text."""
        sums = sums_before(flags)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Part a string column into blocks of whole texts; gives each block's first row. Nulls are empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, TextBlock(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
