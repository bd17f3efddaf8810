"""64-bit hashes of many parts of one byte string at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, spans: list[tuple]) -> list[np.ndarray]:
    """Hashes of the bytes between `starts` and `ends`, each an index array or a slice, for every pair in `spans`."""
    size = 1 << max(12, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, size)[:len(data)], dtype=np.uint64, out=sums[1:])
    back = _powers(_INVERSE, size)[:len(sums)]
    found = []
    for starts, ends in spans:
        value = (sums[ends] - sums[starts]) * back[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        found.append(value ^ (value >> np.uint64(32)))
    return found
