"""A wavelet matrix: a sequence of integers as bit planes with rank and select.

Each plane holds one bit of every value, highest bit first; below a plane, values
whose bit was 0 come before those whose bit was 1, each in their old order. All
methods take arrays and answer for all elements at once.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, size: int):
        """``planes`` is a matrix of 64-bit words, a row per bit, highest bit first."""
        self.planes, self.size = planes, size
        ones = np.bitwise_count(planes).astype(np.int64)
        self._before = np.concatenate(
            [np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = size - self._before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """Index ``values``, all of them below ``2 ** bits``."""
        # A spare word lets a position just past the end be looked up as well.
        planes = np.zeros((bits, len(values) // 64 + 1), np.uint64)
        for row in range(bits):
            bit = values & values.dtype.type(1 << (bits - 1 - row)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[row].view(np.uint8)[:len(packed)] = packed
            values = np.concatenate([values[~bit], values[bit]])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return self.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, bits: int, size: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, "<u8").reshape(bits, -1), size)

    def _ones(self, row: int, at: np.ndarray) -> np.ndarray:
        """How many ones the plane holds before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.planes[row][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before[row][word] + np.bitwise_count(below)

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        bits = len(self.planes)
        out = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for row in reversed(range(bits)):
            bit = np.unpackbits(self.planes[row].view(np.uint8), count=self.size,
                                bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~bit] = out[:self.zeros[row]]
            above[bit] = out[self.zeros[row]:] | out.dtype.type(1 << (bits - 1 - row))
            out = above
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        value = np.zeros(len(at), np.int64)
        for row in range(len(self.planes)):
            bit = (self.planes[row][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(row, at)
            at = np.where(bit, self.zeros[row] + ones, at - ones)
            value = value * 2 + bit
        return value

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each position lands below the last plane when it follows ``symbol``."""
        bits = len(self.planes)
        for row in range(bits):
            ones = self._ones(row, at)
            at = np.where((symbol >> (bits - 1 - row)) & 1 == 1, self.zeros[row] + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        return self._descend(symbol, at) - self._descend(symbol, np.zeros_like(at))

    def count(self, symbol: int) -> int:
        """How often a symbol occurs."""
        return int(self.rank(np.array([symbol]), np.array([self.size]))[0])

    def select(self, symbol: int) -> np.ndarray:
        """All positions of a symbol, in ascending order."""
        bits = len(self.planes)
        if symbol >> bits:
            return np.zeros(0, np.int64)
        first = self._descend(np.array([symbol]), np.array([0]))[0]
        at = first + np.arange(self.count(symbol))
        for row in reversed(range(bits)):
            bit = np.unpackbits(self.planes[row].view(np.uint8), count=self.size, bitorder="little")
            one = symbol >> (bits - 1 - row) & 1
            at = np.flatnonzero(bit == one)[at - (self.zeros[row] if one else 0)]
        return at
