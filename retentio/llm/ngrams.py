"""Hashed byte n-grams of whole texts, lower-cased over A to Z."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from retentio.llm.units import text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def hashed_ngrams(texts: pa.Array, orders: tuple[int, ...], buckets: int) -> Iterator[np.ndarray]:
    """For each text the buckets (a power of two) of its n-grams of every order, one entry per occurrence."""
    data, offsets = text_bytes(texts)
    value = LOWER[data].astype(np.uint32)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    hashed = []
    for order in orders:
        n = max(len(value) - order + 1, 0)
        total = np.full(n, order, np.uint32)
        for i in range(order):
            total *= np.uint32(0x01000193)
            total ^= value[i : i + n]
        hashed.append((total * np.uint32(0x9E3779B1) >> shift).astype(np.int32))
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield np.concatenate([h[start : max(start, end - order + 1)] for order, h in zip(orders, hashed)])
