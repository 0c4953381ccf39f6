"""Hashes of all stretches of a sequence, and minima and maxima of moving windows, for whole arrays at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - width + span], values[width - span :])


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64))) for base in (BASE, pow(BASE, -1, 2**64)))


class Sequence:
    """Items as 64-bit hashes, with the hash of any stretch from running sums."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items
        up, self.down = _powers(1 << len(items).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(items * up[: len(items)]))

    def stretches(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def all_stretches(self, length: int) -> np.ndarray:
        """Well mixed hashes of all stretches of this length, in order."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])
