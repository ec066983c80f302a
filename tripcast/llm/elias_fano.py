"""Monotone numbers in about two bits each plus their spread, searchable as
they are (Elias-Fano coding), for whole arrays of queries at once."""

from __future__ import annotations

import numpy as np

_COUNT = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)
_SELECT = np.array([[([b for b in range(8) if i >> b & 1] + [8] * 8)[k] for k in range(8)] for i in range(256)], dtype=np.uint8)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray, flip: bool) -> np.ndarray:
    """Place of the set bit (or clear bit, with `flip`) of each rank, from 0.
    `before` counts such bits ahead of every 64-bit word."""
    at = np.searchsorted(before, rank, "right") - 1
    word = ~words[at] if flip else words[at]
    left = (rank - before[at]).astype(np.int64)
    parts = np.ascontiguousarray(word)[:, None].view(np.uint8)
    ends = np.cumsum(_COUNT[parts], axis=1, dtype=np.int64)
    byte = (ends <= left[:, None]).sum(axis=1)
    rows = np.arange(len(rank))
    left -= np.where(byte > 0, ends[rows, byte - 1], 0)
    return at * 64 + byte * 8 + _SELECT[parts[rows, byte], left]


class Monotone:
    """A sequence that never falls. `arrays` are all it consists of, so it can
    be written to a file and mapped back."""

    def __init__(self, size: int, shift: int, arrays: tuple[np.ndarray, ...]):
        self.size, self.shift, self.arrays = size, shift, arrays
        self.low, self.high, self.ones, self.zeros = arrays

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        values = values.astype(np.uint64)
        size = len(values)
        top = int(values[-1]) if size else 0
        shift = max(0, (top // max(size, 1)).bit_length() - 1)
        bits = np.zeros((size + (top >> shift) + 64) // 64 * 64 + 64, dtype=np.uint8)
        bits[(values >> np.uint64(shift)).astype(np.int64) + np.arange(size)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = _COUNT[high.view(np.uint8)].reshape(-1, 8).sum(axis=1)
        ones = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
        low = np.zeros(size * shift // 64 + 2, dtype=np.uint64)
        if shift:
            rest = values & np.uint64((1 << shift) - 1)
            place = np.arange(size, dtype=np.uint64) * np.uint64(shift)
            word, offset = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            np.bitwise_or.at(low, word, rest << offset)
            spills = offset > 64 - shift
            np.bitwise_or.at(low, word[spills] + 1, rest[spills] >> (np.uint64(64) - offset[spills]))
        return cls(size, shift, (low, high, ones, np.arange(len(high)) * 64 - ones))

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.shift:
            return np.zeros(len(index), dtype=np.uint64)
        place = index.astype(np.uint64) * np.uint64(self.shift)
        word, offset = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        value = self.low[word] >> offset
        spills = offset > 64 - self.shift
        value[spills] |= self.low[word[spills] + 1] << (np.uint64(64) - offset[spills])
        return value & np.uint64((1 << self.shift) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = _select(self.high, self.ones, index, flip=False) - index
        return (high.astype(np.uint64) << np.uint64(self.shift) | self._low(index)).astype(np.int64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number not below each value; `size` if none is."""
        high = values >> self.shift
        last = int(self.zeros[-1])
        inside = high < last
        group = np.minimum(high, last - 1)
        start = np.where(group > 0, _select(self.high, self.zeros, np.maximum(group - 1, 0), flip=True) - (group - 1), 0)
        end = _select(self.high, self.zeros, group, flip=True) - group
        start, end = np.minimum(start, self.size), np.minimum(end, self.size)
        rest = (values & ((1 << self.shift) - 1)).astype(np.uint64)
        while True:  # halve what is left of each group
            open_ = np.flatnonzero(start < end)
            if not len(open_):
                break
            middle = (start[open_] + end[open_]) // 2
            below = self._low(middle) < rest[open_]
            start[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
        return np.where(inside, start, self.size)
