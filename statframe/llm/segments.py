"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest preceding segment that starts at a lower prefix sum, or -1 if none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for every maximal-scoring segment.

    These are the highest-scoring segment and, recursively, those on either side of it. Segments
    are disjoint, ordered by position and have positive scores. No segment has a prefix or suffix
    that sums to zero or less. ``end`` is exclusive.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for index, total_before, total_after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_index = index, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].total_before >= total_before:
                prev_index = segments[prev_index].lower
            if prev_index < 0 or segments[prev_index].total_after >= total_after:
                break
            merged = segments[prev_index]
            del segments[prev_index:]
            start = merged.start
            total_before = merged.total_before
            prev_index = merged.lower
        segments.append(
            _Segment(start, index + 1, total_before, total_after, prev_index)
        )
    return [
        (seg.start, seg.end, seg.total_after - seg.total_before) for seg in segments
    ]
