"""Jaccard similarity settings and the minimum overlap bounds derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfmeter.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words(texts, fold_case=True).shingle_sets(self.width)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to match. This is also the minimum size of a match."""
        return _ceil_multiply(sizes, self.ratio)

    def least_overlap_with_larger(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to match a set of equal or greater size."""
        return _ceil_multiply(sizes, 2 * self.ratio / (1 + self.ratio))


def _ceil_multiply(sizes: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-sizes * factor.numerator // factor.denominator)
