"""A minimal perfect hash function over one shard's 128-bit keys, using about three bits per key.

Keys are hashed into a bit array. Keys without a collision set their bit, and the rest are rehashed into a smaller
array. A key's slot is its rank: the number of set bits before its own (Limasset, Rizk, Chikhi and Peterlongo,
"Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from collections.abc import Sequence
from typing import Self

import numpy as np

from rookery.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2

# A million distinct keys need about 20 levels. Only duplicate keys collide indefinitely.
_MAX_LEVELS = 200


class PerfectHash:
    """Maps each of the n keys it was built from, given as two 64-bit halves, to a unique slot from 0 to n - 1."""

    def __init__(self, bits: np.ndarray, level_sizes: Sequence[int]):
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> Self:
        levels = []
        while len(high) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("A perfect hash needs distinct keys.")
            size = (_BITS_PER_KEY * len(high) // 64 + 1) * 64
            positions = _bit_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        return cls(
            np.packbits(np.concatenate(levels), bitorder="little").view("<u8"),
            list(map(len, levels)),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending, level_start = np.arange(len(high)), 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _bit_positions(high[pending], low[pending], level, size),
                64,
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
            if not len(pending):
                break
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(
        np.int64
    )
