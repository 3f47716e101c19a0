"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """The positions ``first`` to ``last`` (inclusive) and the sum of their scores."""

    first: int
    last: int
    score: float


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Find all maximal scoring segments in one linear pass (Ruzzo and Tompa, ISMB 1999).

    Args:
        positive_scores: (position, score) pairs for scores above zero, in ascending position order.
        background_score: the score of every other position; must not be positive.
    """
    # Each candidate holds its endpoints, the cumulative score before and after it, and a pointer to
    # the nearest earlier candidate with a lower starting total. The pointers keep the search linear.
    candidates: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in positive_scores:
        first, low = position, total + background_score * (position - prev_position - 1)
        total, prev_position = low + score, position
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx][2] >= low:
                lower_idx = candidates[lower_idx][4]
            if lower_idx < 0 or candidates[lower_idx][3] >= total:
                break
            merge_idx = lower_idx
            first, _, low, _, lower_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((first, position, low, total, lower_idx))
    return [
        Segment(first, last, high - low) for first, last, low, high, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Gumbel distribution of the top segment score in background text.

    Among n positions, ``rate * n * exp(-decay * s)`` segments are expected to score s or more
    (Karlin and Altschul, PNAS 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, positions: int, segments: int, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to segments from background text, adding one pseudo-segment of score 1 as a prior."""
        return cls((segments + 1) / (positions + 1), (segments + 1) / (total_score + 1))

    def surprise(self, score: float, positions: int) -> float:
        """Return the negative log p-value of ``score`` in background text of length ``positions``."""
        log_expected = math.log(self.rate * positions) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))
