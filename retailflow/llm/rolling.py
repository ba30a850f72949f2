"""Position-independent hashes of any stretch of bytes, for whole arrays at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_tables: dict[str, np.ndarray] = {}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_tables.get("up", ())) <= length:
        size = 1 << max(16, int(length).bit_length())
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Hashes stretches ``[start, end)`` of one text; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of this length."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:-length]) * self._down[:count] + np.uint64(length))
