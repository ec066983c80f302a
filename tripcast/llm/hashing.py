"""Hashes of substrings, computed for a whole block of bytes at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0 up to base ** (count - 1), modulo 2 ** 64; kept for reuse."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Substrings:
    """Equal substrings of `data`, bytes or 64-bit hashes of words, hash alike,
    wherever they start."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _power(_BASE, len(data)), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the `length` bytes from each position on."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _power(_INVERSE, count)) if count else np.empty(0, np.uint64)
