"""Rolling hashes of byte strings, computed for a whole text at once.

A string c0 c1 ... hashes to sum(value[ck] * BASE**k) modulo 2**64.  From the
running sums of a text, the hash of any of its substrings takes one
subtraction and one multiplication, so every window of a text is hashed in a
handful of array operations.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible scrambling)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Roller:
    """Substring hashes of one text; ``seed`` picks an independent hash."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 0):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
        self.up, self.down = self.powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.up[:len(data)], out=self.sums[1:])

    @classmethod
    def powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """BASE**k and its inverse for k < n; kept for texts of usual length."""
        size = max(1 << 16, 1 << (n - 1).bit_length())
        if size not in cls._powers:
            pair = []
            for step in (BASE, pow(BASE, -1, 1 << 64)):
                steps = np.full(size, step, np.uint64)
                steps[0] = 1
                pair.append(np.multiply.accumulate(steps))
            if size > 1 << 20:
                return pair[0], pair[1]
            cls._powers[size] = (pair[0], pair[1])
        return cls._powers[size]

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every substring of ``width`` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])
