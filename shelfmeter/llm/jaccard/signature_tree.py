"""Signature trees for running one bounded partition of the similarity join inside a Spark task.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes. Together
these give an upper bound on the overlap between any two sets under a pair of nodes. Each leaf is a single set, so
the bound is exact between leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shelfmeter.llm.arrays import segment_ids

_FANOUT = 4
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(_FANOUT**2), _FANOUT)
_WORDS_PER_STEP = 1 << 18


def token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, omitting tokens unique to one set as they cannot add to an overlap."""
    _, codes, set_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = set_counts[codes] > 1
    width = np.count_nonzero(set_counts > 1) // 64 + 1
    bits = (np.cumsum(set_counts > 1) - 1)[codes[is_shared]]
    words = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        words,
        segment_ids(offsets)[is_shared] * width + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return words.reshape(-1, width)


class NodeSignatures(NamedTuple):
    """Token bitmaps and set size ranges for a batch of nodes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def at(self, indices: np.ndarray) -> NodeSignatures:
        return NodeSignatures(
            self.bitmaps[indices], self.smallest[indices], self.largest[indices]
        )

    def parents(self) -> NodeSignatures:
        group_starts = np.arange(0, len(self.bitmaps), _FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum
        return NodeSignatures(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(self, other: NodeSignatures, threshold: Fraction) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity meets `threshold`."""
        shared_bits = np.bitwise_count(self.bitmaps & other.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(shared_bits, np.minimum(self.largest, other.largest))
        min_union = (
            np.maximum(self.smallest, max_overlap)
            + np.maximum(other.smallest, max_overlap)
            - max_overlap
        )
        return max_overlap * threshold.denominator >= min_union * threshold.numerator


class SignatureTree:
    """A tree over the sets indexed by `members`, sorted by size to keep each node's size range narrow."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.members = members[np.argsort(sizes[members], kind="stable")]
        self.levels = [NodeSignatures(bitmaps, sizes, sizes).at(self.members)]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def links(
        self, other: SignatureTree, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse both trees together and yield matching member pairs. A self-join yields each pair once."""
        if other is self and len(self.members) == 1:
            return
        pairs_per_step = max(1, _WORDS_PER_STEP // self.levels[0].bitmaps.shape[1])
        root = np.zeros(1, np.int64)
        stack = [(max(len(self.levels), len(other.levels)) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            is_candidate = (
                self._level(height)
                .at(left)
                .may_link(other._level(height).at(right), threshold)
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield self.members[left], other.members[right]
                continue
            left, right = self._child_pairs(other, height - 1, left, right)
            for start in range(0, len(left), pairs_per_step):
                batch = slice(start, start + pairs_per_step)
                stack.append((height - 1, left[batch], right[batch]))

    def _level(self, height: int) -> NodeSignatures:
        """Return the signatures at `height`, clamped to the root level."""
        return self.levels[min(height, len(self.levels) - 1)]

    def _child_pairs(
        self, other: SignatureTree, height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple:
        left = (left[:, None] * _FANOUT + _LEFT_CHILD).ravel()
        right = (right[:, None] * _FANOUT + _RIGHT_CHILD).ravel()
        is_valid = (left < len(self._level(height).bitmaps)) & (
            right < len(other._level(height).bitmaps)
        )
        if other is self:
            is_valid &= left <= right if height else left < right
        return left[is_valid], right[is_valid]
