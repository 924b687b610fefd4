"""A minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo, 2017), using about 3.3 bits per key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfmeter.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_REMAINING_KEY = 2


class PerfectHash:
    """Maps n distinct 128-bit keys, each given as two 64-bit halves, one-to-one onto the slots 0 to n - 1.

    Each level is a bit array. A key is assigned to the first level where it collides with no other remaining key,
    and its slot is the rank of its bit (the number of set bits before it).
    """

    def __init__(self, level_sizes: Sequence[int], bits: np.ndarray) -> None:
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(high):
            if len(levels) == 200:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-_BITS_PER_REMAINING_KEY * len(high) // 64) * 64
            positions = _bit_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            has_collision = ~levels[-1][positions]
            high = high[has_collision]
            low = low[has_collision]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls([len(level) for level in levels], bits)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(high), -1)
        unresolved, bit_offset = np.arange(len(high)), 0
        for level, size in enumerate(self.level_sizes):
            positions = bit_offset + _bit_positions(
                high[unresolved], low[unresolved], level, size
            )
            words = self.bits[positions >> 6]
            bit = np.uint64(1) << (positions & 63).view(np.uint64)
            found = words & bit != 0
            slots[unresolved[found]] = (
                self._set_before[positions >> 6] + np.bitwise_count(words & bit - 1)
            )[found]
            unresolved = unresolved[~found]
            bit_offset = bit_offset + size
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high, level) ^ low) % size).view(np.int64)
