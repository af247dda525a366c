"""Words of whole Arrow batches as numpy arrays.

A word is a run of characters other than the space and U+0009 to U+000D, so
it can be found in UTF-8 bytes without decoding them. Words, lines and other
stretches are compared by 64-bit fingerprints of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are taken together up to so many bytes; a longer text stands alone.
BLOCK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    size = BLOCK_BYTES + 1
    while size < count:
        size *= 2
    return (_powers if size == BLOCK_BYTES + 1 else _powers.__wrapped__)(int(base), size)[:count]


@dataclass
class Block:
    """The bytes of some texts, one after the other.

    ``offsets`` has where each text starts, and the end of the last one.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        if len(self.data):
            sums = np.cumsum((self.data + np.uint64(1)) * powers(BASE, len(self.data)), dtype=np.uint64)
        else:
            sums = np.empty(0, np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), sums))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A fingerprint of the bytes of each stretch."""
        found = (self.sums[ends] - self.sums[starts]) * powers(BASE_INVERSE, len(self.sums))[starts]
        return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each word."""
        inside = ~SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        # Neighbouring texts do not share a word.
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, self.owners(starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut an Arrow array of strings into blocks; NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last


def runs_of(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``size`` neighbouring words of one text, in order, and
    the place of the first word of each."""
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(hashes) - size + 1
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found *= BASE
        found += hashes[i : i + count]
    at = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return mix(found[at]), at
