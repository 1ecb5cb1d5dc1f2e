"""Hashes of stretches of a text, made from running sums instead of one by one."""

from __future__ import annotations

import numpy as np

_ODD = 0xD6E8FEB86659FD93
_INVERSE = pow(_ODD, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class StretchHashes:
    """64-bit hashes of any stretch of ``data`` in constant time; they depend on its bytes alone, not on where it lies."""

    up, down = _powers(_ODD, 1 << 12), _powers(_INVERSE, 1 << 12)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(StretchHashes.up) < n:
            StretchHashes.up, StretchHashes.down = _powers(_ODD, 2 * n), _powers(_INVERSE, 2 * n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return h ^ (h >> np.uint64(29))
