"""Jaccard threshold bounds in integer arithmetic, so rounding never drops a pair exactly at the threshold."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


class Jaccard:
    """A Jaccard threshold: two sets are similar if their intersection over union is at least ``threshold``."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("a similarity threshold is above 0 and at most 1")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to be similar."""
        return -(-(size + other_size) * self.part // (self.part + self.whole))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.part // self.whole)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares at most ``overlap`` elements."""
        return overlap * (self.part + self.whole) // self.part - size
