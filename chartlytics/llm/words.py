"""The words of a batch of texts as numpy arrays.

A word is a longest run of bytes other than the six ASCII white-space
characters (space and 0x09 to 0x0D). Texts are read straight from their Arrow
buffers, so no Python object is made per word. Words and runs of words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DIGITS = np.random.default_rng(20_240_817).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = np.random.default_rng(77_003).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that similar inputs spread evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


class Words:
    """Words of some texts.

    `begin` and `end` are each word's byte range in `data`; the words of text
    i are those from `first[i]` to `first[i + 1]`; `at[i]` is where it begins
    in `data`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        binary = texts.cast(pa.large_string()).cast(pa.large_binary())
        n = len(binary)
        _, offsets, data = binary.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.data = _LOWER[raw] if lower else raw
        self.at = at - at[0]
        word = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[self.at] = True
        before, after = word.copy(), word.copy()
        before[1:] &= ~word[:-1] | edge[1:-1]
        after[:-1] &= ~word[1:] | edge[1:-1]
        self.in_word = word
        self.begin = np.flatnonzero(before)
        self.end = np.flatnonzero(after) + 1
        self.first = np.searchsorted(self.begin, self.at)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.at) - 1

    def text_of_word(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text holds."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.at])

    def hash_ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_DIGITS[self.data] * _power(_BASE, len(self.data))[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * _power(_INVERSE, len(self.data) + 1)[begin])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_ranges(self.begin, self.end)

    def runs(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The position of each run of `size` words of one text, and the run's hash."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = hashes[:n] * _STEPS[0]
        for k in range(1, size):
            total += hashes[k : k + n] * _STEPS[k]
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        whole = np.flatnonzero(np.arange(n) + size <= last)
        return whole, mix(total[whole])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or one longer text."""
    sizes = batch.column(text).cast(pa.large_string()).cast(pa.large_binary())
    if not len(sizes):
        return
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    begin = 0
    while begin < len(sizes):
        end = int(np.searchsorted(ends, ends[begin] + SLICE_BYTES, side="right")) - 1
        end = min(len(sizes), max(end, begin + 1))
        yield batch.slice(begin, end - begin)
        begin = end
