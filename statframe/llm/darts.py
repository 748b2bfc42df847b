"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a Poisson process of points ("darts") in the weight-rank plane. A dart
hits a set if it lies below the element's weight in that set. Each dart maps to one signature
position, which stores the minimum rank of its hits. Two signatures match at a position with a
probability equal to the generalised Jaccard similarity of the sets.

Only about the first ``k log k`` hits matter. The plane is divided into regions that double in size
along both axes, and regions into unit-area cells, so only cells near the origin are evaluated.
"""

from __future__ import annotations

from itertools import count
from math import e, factorial, log

import numpy as np

from statframe.llm.ragged import enumerate_lists
from statframe.llm.words import GOLDEN_GAMMA, WeightedSets, mix64

# Poisson(1) CDF scaled to 64 bits: a cell has more than n darts if its hash exceeds entry n.
_POISSON_CDF_THRESHOLDS = [
    np.uint64(2**64 * sum(1 / (e * factorial(k)) for k in range(n + 1)))
    for n in range(16)
]


def dart_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute one signature row of ``num_hashes`` unsigned 64-bit values per set."""
    total_weights = sets.totals()
    set_ids = np.repeat(np.arange(len(total_weights)), np.diff(sets.offsets))
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    target_hits = num_hashes * (log(num_hashes) + 2)
    while (is_incomplete := np.isinf(min_ranks).any(axis=1)).any():
        active = np.flatnonzero(is_incomplete[set_ids])
        max_ranks = target_hits / total_weights[set_ids[active]]
        _update_min_hashes(
            min_ranks,
            set_ids[active],
            sets.elements[active],
            sets.weights[active],
            max_ranks,
        )
        target_hits *= 2
    return min_ranks.view(np.uint64)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one signed hash per set and LSH band. Equal hashes mean the whole band matches."""
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(signatures), num_bands)
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return keys.view(np.int64)


def _update_min_hashes(
    min_ranks: np.ndarray,
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place from all darts below each element's weight and maximum rank."""
    num_hashes = min_ranks.shape[1]
    for weight_level in count():
        active = np.flatnonzero(weights > 2**weight_level - 1)
        if not len(active):
            return
        for rank_level in count():
            active = active[max_ranks[active] > 2**rank_level - 1]
            if not len(active):
                break
            hit_idx, ranks, random_bits = _hits_in_region(
                elements[active],
                weights[active],
                max_ranks[active],
                weight_level,
                rank_level,
            )
            hash_idx = (random_bits * np.uint64(num_hashes) >> 32).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(),
                set_ids[active[hit_idx]] * num_hashes + hash_idx,
                ranks,
            )


def _hits_in_region(
    elements: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and 32 extra random bits for each hit in one region."""
    cell_width = 2.0 ** (weight_level - rank_level)
    x_limits = np.minimum((weights - (2**weight_level - 1)) / cell_width, 2**rank_level)
    y_limits = np.minimum(
        (max_ranks - (2**rank_level - 1)) * cell_width, 2**weight_level
    )
    num_columns = np.ceil(x_limits).astype(np.int64)
    element_idx, cell_idx = enumerate_lists(
        num_columns * np.ceil(y_limits).astype(np.int64)
    )
    row, column = np.divmod(cell_idx, num_columns[element_idx])
    region_seeds = mix64(elements + np.uint64(1 + 64 * weight_level + rank_level))
    seeds = mix64(
        region_seeds[element_idx] + (row << 32 | column).view(np.uint64) * GOLDEN_GAMMA
    )

    dart_cells = []
    dart_seeds = []
    active_cells = np.arange(len(seeds))
    for dart_number, threshold in enumerate(_POISSON_CDF_THRESHOLDS, start=1):
        active_cells = active_cells[seeds[active_cells] > threshold]
        dart_cells.append(active_cells)
        dart_seeds.append(seeds[active_cells] + np.uint64(dart_number))
        if not len(active_cells):
            break
    dart_cells = np.concatenate(dart_cells)
    dart_hashes = mix64(np.concatenate(dart_seeds))
    element_idx = element_idx[dart_cells]
    x = column[dart_cells] + (dart_hashes >> 32).view(np.int64) * 2.0**-32
    y = row[dart_cells] + (mix64(dart_hashes) >> 11).view(np.int64) * 2.0**-53
    hits = np.flatnonzero((x < x_limits[element_idx]) & (y < y_limits[element_idx]))
    return (
        element_idx[hits],
        2**rank_level - 1 + y[hits] / cell_width,
        dart_hashes[hits] & np.uint64(0xFFFFFFFF),
    )
