"""Maximal-scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` of elements whose scores sum to ``score``."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    last_lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those on either side of it.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Each positive score starts a
    candidate, which merges with the latest one whose cumulative score is lower at both start and
    end. ``last_lower`` skips candidates that started no lower, so none is searched twice.
    """
    candidates: list[_CandidateSegment] = []
    total = 0.0
    for idx, score in enumerate(scores):
        start = idx
        total_before = total
        total = total + score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < total_before:
                if prev.total_after >= total:
                    break
                start = prev.start
                total_before = prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.last_lower
        candidates.append(
            _CandidateSegment(start, idx + 1, total_before, total, prev_idx)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


class ExtremeValueLaw(NamedTuple):
    """The Gumbel distribution of segment scores in random sequences (Karlin and Altschul, 1990).

    A sequence of n elements is expected to contain ``rate * n * exp(-decay * s)`` maximal segments
    that score s or more.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_elements: float, num_segments: float, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit by maximum likelihood, adding one pseudo-segment of score 1, as log-odds imply."""
        return cls(
            (num_segments + 1) / (num_elements + 1),
            (num_segments + 1) / (total_score + 1),
        )

    def surprise(self, score: float, num_elements: int) -> float:
        """Return the negative log of the expected number of segments scoring at least ``score``."""
        return self.decay * score - math.log(self.rate * num_elements)
