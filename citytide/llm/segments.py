"""Find maximal-scoring segments in score sequences and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from citytide.operators.workers import register_module_by_value

_MIN_FIT_SAMPLES = 10


class _Segment(NamedTuple):
    start: int
    stop: int
    low: int  # cumulative score before the segment
    high: int  # cumulative score at the end of the segment
    lower: int  # index of the nearest preceding segment with a smaller ``low``, or -1


def find_maximal_segments(scores: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return ``(start, stop, score)`` for all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are defined recursively: the highest-scoring segment, plus the maximal segments to its left and right.
    """
    segments: list[_Segment] = []
    total = 0
    for index, score in enumerate(scores):
        start, low = index, total
        total += score
        if score <= 0:
            continue
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].high >= total:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            start = prev_segment.start
            low = prev_segment.low
            prev_idx = prev_segment.lower
        segments.append(_Segment(start, index + 1, low, total, prev_idx))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in segments
    ]


class Scan:
    """Single vectorised pass over the integer ``scores`` of ``count`` sequences, identified by ascending ``rows``.

    A maximal segment never spans a point where the cumulative sum is at its running minimum. The scan splits sequences
    into blocks at these points and computes each block's peak score, so only high-scoring blocks need to be searched.
    """

    def __init__(self, scores: np.ndarray, rows: np.ndarray, count: int):
        # Offset each sequence below all earlier totals so that the running minimum resets at sequence boundaries.
        totals = np.cumsum(scores) - rows * (np.abs(scores).sum() + 1)
        running_min = np.minimum.accumulate(totals - scores)
        starts = np.flatnonzero(totals - scores == running_min)
        self._scores = scores
        self._bounds = np.append(starts, len(scores))
        self._rows = rows[starts]
        self._peaks = np.maximum.reduceat(totals - running_min, starts)
        self.best = np.zeros(count, np.int64)
        np.maximum.at(self.best, self._rows, self._peaks)

    def segments_above(
        self, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, start, stop, score)`` for each maximal segment that scores above its row's threshold."""
        for block in np.flatnonzero(self._peaks > thresholds[self._rows]).tolist():
            row = self._rows[block]
            offset = self._bounds[block]
            for start, stop, score in find_maximal_segments(
                self._scores[offset : self._bounds[block + 1]].tolist()
            ):
                if score > thresholds[row]:
                    yield row, offset + start, offset + stop, score


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores under the null hypothesis (Karlin and Altschul, 1990).

    In the tail above ``onset``, a sequence of length ``n`` is expected to contain ``rate * n * exp(-decay * excess)``
    segments scoring at least ``onset + excess``, so its maximum score follows a Gumbel distribution.
    """

    decay: float
    rate: float
    onset: float

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log of the E-value, the expected number of segments scoring at least this high."""
        return self.decay * (scores - self.onset) - np.log(
            self.rate * np.maximum(lengths, 1)
        )

    def floor(self, lengths: np.ndarray, e_value: float) -> np.ndarray:
        """Return the score threshold above which at most ``e_value`` segments are expected by chance."""
        return (
            self.onset
            + np.maximum(np.log(self.rate * np.maximum(lengths, 1) / e_value), 0)
            / self.decay
        )


def fit_null_distribution(
    max_scores: np.ndarray, lengths: np.ndarray, fallback: NullDistribution
) -> NullDistribution:
    """Return the maximum-likelihood fit to ``max_scores``, or ``fallback`` if there are too few samples.

    Only the upper tail follows the distribution, so scores at or below the median are treated as left-censored.
    """
    max_scores = max_scores[lengths > 0]
    lengths = lengths[lengths > 0]
    onset = float(np.median(max_scores)) if len(max_scores) else 0.0
    excess = np.maximum(max_scores - onset, 0)
    tail = excess[excess > 0]
    if len(tail) < _MIN_FIT_SAMPLES:
        return fallback
    low, high = 1 / tail.mean(), 100 / tail.mean()
    for _ in range(50):
        decay = (low + high) / 2
        exposure = lengths * np.exp(-decay * excess)
        is_too_low = 1 / decay + np.average(excess, weights=exposure) > tail.mean()
        low, high = (decay, high) if is_too_low else (low, decay)
    return NullDistribution(float(decay), float(len(tail) / exposure.sum()), onset)


register_module_by_value(__name__)
