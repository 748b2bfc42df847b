"""Similarity join over a bounded number of weighted sets, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from statframe.llm.words import WeightedSets

_BITS_PER_ELEMENT = 8


def spanning_links(
    sets: WeightedSets,
    components: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
    is_eligible: Callable[[int, int], bool],
) -> Iterator[tuple[int, int]]:
    """Yield ``(query, candidate)`` edges that form a spanning forest over ``components``.

    An edge is an eligible pair whose generalised Jaccard similarity is at least ``threshold``. All
    weights must be at least 1, so that the Hamming distance between two parity bitmaps is a lower
    bound on the weight of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This
    bound prunes nearly all non-matching pairs.
    """
    totals = sets.totals()
    bitmaps = _parity_bitmaps(sets)
    components = components.copy()
    candidate_totals = totals[candidates]
    candidate_bitmaps = bitmaps[candidates]
    for query in queries.tolist():
        distances = np.bitwise_count(candidate_bitmaps ^ bitmaps[query]).sum(axis=1)
        pair_totals = candidate_totals + totals[query]
        may_match = pair_totals - distances >= threshold * (pair_totals + distances)
        for candidate in candidates[
            may_match & (components[candidates] != components[query])
        ].tolist():
            if components[candidate] != components[query] and is_eligible(
                query, candidate
            ):
                overlap = sets.overlap(query, candidate)
                if overlap >= threshold * (totals[query] + totals[candidate] - overlap):
                    components[components == components[candidate]] = components[query]
                    yield query, candidate


def _parity_bitmaps(sets: WeightedSets) -> np.ndarray:
    num_sets = len(sets.offsets) - 1
    words_per_bitmap = _BITS_PER_ELEMENT * len(sets.elements) // (64 * num_sets) + 1
    bitmaps = np.zeros(num_sets * words_per_bitmap, np.uint64)
    row_offsets = np.repeat(
        np.arange(num_sets) * words_per_bitmap, np.diff(sets.offsets)
    )
    word_indices = row_offsets + ((sets.elements >> 6) % words_per_bitmap).view(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.elements & 63))
    return bitmaps.reshape(num_sets, words_per_bitmap)
