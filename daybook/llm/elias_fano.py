"""Elias-Fano coding of sorted integers: near-minimal space, any entry at once.

A number is split into low bits, stored as they are, and high bits, stored as
gaps in unary.  n numbers below u take about 2 + log2(u / n) bits each.  The
place of every 256th one in the unary part is kept, so that ``select`` reads
only a short stretch.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256
HEADER = np.dtype([("n", "<u8"), ("low_bits", "<u8"), ("low_bytes", "<u8"), ("high_bytes", "<u8")])


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing, non-negative integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
    places = np.arange(low, dtype=np.uint64)
    lows = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8), bitorder="little")
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    unary[ones] = 1
    highs = np.packbits(unary, bitorder="little")
    header = np.array([(n, low, len(lows), len(highs))], HEADER)
    return (header.tobytes() + lows.tobytes() + highs.tobytes()
            + ones[::SAMPLE].astype("<u4").tobytes())


class EliasFano:
    """Read access to coded integers, from bytes or a memory map."""

    def __init__(self, data):
        header = np.frombuffer(data, HEADER, 1)[0]
        self.n, self.low = int(header["n"]), int(header["low_bits"])
        at = HEADER.itemsize
        self.lows = np.frombuffer(data, np.uint8, int(header["low_bytes"]), at)
        at += len(self.lows)
        self.highs = np.frombuffer(data, np.uint8, int(header["high_bytes"]), at)
        at += len(self.highs)
        self.samples = np.frombuffer(data, "<u4", -(-self.n // SAMPLE), at)

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low:
            return np.zeros(last - first, np.uint64)
        start, end = first * self.low, last * self.low
        bits = np.unpackbits(self.lows[start // 8:-(-end // 8)], bitorder="little")
        bits = bits[start % 8:start % 8 + end - start].reshape(-1, self.low)
        return bits @ (np.uint64(1) << np.arange(self.low, dtype=np.uint64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(self.n)
        return (ones.astype(np.uint64) << np.uint64(self.low)) | self._low(0, self.n)

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, skip = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, size = place // 8, SAMPLE // 4
        while True:
            bits = np.unpackbits(self.highs[byte:byte + size], bitorder="little")
            bits[:place % 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > skip:
                high = byte * 8 + int(ones[skip]) - i
                return (high << self.low) | int(self._low(i, i + 1)[0])
            size *= 4
