"""Hashes of any stretch of a byte array, all at once.

With a running sum of ``code(byte) * B**position`` modulo 2**64, the difference of two sums divided by
``B**start`` depends on the bytes between them alone.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, 1 << 16), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of all bits over the whole word."""
    values = values ^ values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class StretchHashes:
    """Hashes of stretches of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers_of(_INVERSE, len(self.sums))[starts])

    def sliding(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * _powers_of(_INVERSE, n))
