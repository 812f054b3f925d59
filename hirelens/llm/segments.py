"""Maximal scoring segments of a score sequence, and their statistical significance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A token range from `start` (inclusive) to `end` (exclusive), with its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_score: float
) -> list[Segment]:
    """Return all maximal scoring segments, left to right, using the linear-time Ruzzo-Tompa algorithm.

    Tokens at `positions` (sorted ascending) have the positive `scores`; all others have the negative
    `gap_score`. Each candidate links to the nearest preceding candidate that starts at a lower
    cumulative score, so a search never revisits candidates that an earlier search skipped.
    """
    candidates: list[_Candidate] = []
    total, next_position = 0.0, 0
    for position, score in zip(positions, scores):
        start, total_before = position, total + gap_score * (position - next_position)
        total = total_before + score
        next_position = position + 1
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            merged = candidates[lower_index]
            del candidates[lower_index:]
            start, total_before, lower_index = (
                merged.start,
                merged.total_before,
                merged.lower,
            )
        candidates.append(
            _Candidate(start, next_position, total_before, total, lower_index)
        )
    return [
        Segment(start, end, total_after - total_before)
        for start, end, total_before, total_after, _ in candidates
    ]


def fit_background_log_rate(scores: np.ndarray, num_tokens: int) -> float:
    """Estimate log K, where a text of n tokens has K n exp(-s) segments scoring at least s by chance.

    This is the Karlin-Altschul extreme value distribution, whose scale is 1 for log-odds scores. K is
    calibrated at the median of `scores`, the segment scores observed in `num_tokens` background tokens.
    """
    median = float(np.median(scores)) if len(scores) else 0.0
    return (
        float(np.log((np.count_nonzero(scores >= median) + 1) / (num_tokens + 1)))
        + median
    )


def neg_log_e_value(score: float, num_tokens: int, background_log_rate: float) -> float:
    """Return -log(E), where E is the expected number of chance segments scoring this high in a text of this length."""
    return score - background_log_rate - float(np.log(max(num_tokens, 1)))
