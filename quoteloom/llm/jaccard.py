"""Set size and overlap bounds derived from a Jaccard similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column

Sizes = int | np.ndarray | Column


@dataclass(frozen=True)
class Threshold:
    """A minimum similarity, stored as the fraction ``shared / whole`` for exact comparisons."""

    shared: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"A similarity lies above 0 and at most at 1, not at {similarity}."
            )
        return cls(fraction.numerator, fraction.denominator)

    def is_met(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets with the given sizes and ``overlap`` meet the threshold."""
        return overlap * (self.shared + self.whole) >= (size + other_size) * self.shared

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.shared // self.whole)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared element with every similar set."""
        return np.minimum(size - self.least_overlap(size) + 1, size)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares at most ``overlap`` elements."""
        return overlap * (self.shared + self.whole) // self.shared - size
