"""Vectorised text scanning for code that runs inside Spark tasks.

Texts arrive as Arrow columns and are scanned as bytes: no Python string is made
per document or word. A *unit* is one byte or one word, held as a 64-bit number,
and the fingerprint of any stretch of units comes from one running sum:
``sum(unit[i] * BASE**i)`` modulo 2**64, divided by ``BASE**start``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step works on, and units per fingerprint block: what bounds a task's memory.
SLICE_BYTES = 4 << 20
BLOCK_UNITS = 1 << 19

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_UNITS + 1024), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Running:
    """Running fingerprint over an array of units."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        power, self.inverse = powers(n + 1)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(units * power[:n], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of units[start:end], equal for equal content wherever it stands."""
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of every stretch of ``length`` units."""
        return (self.total[length:] - self.total[:-length]) * self.inverse[: len(self.total) - length]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text column of each holds SLICE_BYTES at most, or one row."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one more entry for the end); null is empty."""
    data = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, values = data.buffers()
    starts = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
    if values is None or not len(starts) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(data) + 1, np.int64)
    return np.frombuffer(values, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def byte_units(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after it
    first: np.ndarray  # index of each text's first word, and the number of words


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``is_word`` (256 booleans), none across two texts."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def word_units(data: np.ndarray, found: Words) -> np.ndarray:
    """One number per word, equal for equal words."""
    out = np.empty(len(found.start), np.uint64)
    at = 0
    while at < len(out):
        base = found.start[at]
        end = max(at + 1, int(np.searchsorted(found.end, base + BLOCK_UNITS, "right")))
        running = Running(byte_units(data[base : found.end[end - 1]]))
        out[at:end] = running.of(found.start[at:end] - base, found.end[at:end] - base)
        at = end
    return mix(out)


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... anew for every count."""
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(first, counts)
