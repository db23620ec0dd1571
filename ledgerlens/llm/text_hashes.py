"""Hashes of the words of many texts at once, by array arithmetic.

A word is a maximal run of bytes that are not separators. Its hash is a
polynomial over its bytes modulo 2**64, taken from one running sum over the
whole batch, then scrambled; no Python loop runs over words. Hashes depend on
the word alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: White space and every other ASCII character that is neither letter nor digit.
NON_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

#: Text handled in one step; a longer single text is a step of its own.
STEP_BYTES = 1 << 20
#: Bytes hashed at once, so that a very long text needs little more memory than a short one.
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mixing of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            tables = []
            for factor in (self.base, self.inverse):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                tables.append(np.multiply.accumulate(table))
            self.up, self.down = tables
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of a batch of texts, in order. ``first`` has one entry more than there are texts."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the number of them in each text."""
        n = len(self.hashes)
        counts = np.maximum(self.counts - size + 1, 0)
        if n < size or not counts.any():
            return np.empty(0, np.uint64), counts
        up, down = _WORD_POWERS.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:n], out=sums[1:])
        at = positions(self.first[:-1], counts)
        return scramble((sums[at + size] - sums[at]) * down[at]), counts


def positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` numbers for each i."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def block_ends(data: np.ndarray, is_word: np.ndarray) -> Iterator[int]:
    """Ends of successive blocks of ``data``, each at a separator or the end of the data, so that no word is cut."""
    end = 0
    while end < len(data):
        end += BLOCK_BYTES
        while end < len(data) and is_word[data[end : end + BLOCK_BYTES]].all():
            end += BLOCK_BYTES
        if end < len(data):
            end += int(np.argmin(is_word[data[end : end + BLOCK_BYTES]]))
        yield min(end, len(data))


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes, lower: bool) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``; A-Z count as a-z if ``lower``."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes, begins, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for to in block_ends(data, is_word):
        block, n = data[at:to], to - at
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = is_word[block]
        breaks = np.zeros(n + 1, bool)
        breaks[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, "right")] - at] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        up, down = _BYTE_POWERS.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[block] * up[:n], out=sums[1:])
        hashes.append(scramble((sums[ends] - sums[starts]) * down[starts]))
        begins.append(starts + at)
        at = to
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets))


def word_batches(
    batch: pa.RecordBatch, text: str = "text", separators: bytes = WHITE_SPACE, lower: bool = False
) -> Iterator[tuple[int, Words]]:
    """The first row and the words of successive groups of rows; a null text has none."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        own = offsets[at : to + 1]
        yield at, hash_words(data[own[0] : own[-1]], own - own[0], separators, lower)
        at = to
