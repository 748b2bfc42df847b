"""64-bit word and word-shingle hashes for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from statframe.llm.ragged import enumerate_lists, lengths_to_offsets

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_BLOCK_SIZE = 4096
_CODE_POINTS = 0x110000
# There are no cased or whitespace characters beyond the first two Unicode planes.
_CASED_CODE_POINTS = 0x20000


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser. Only zero maps to zero."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def is_not_space(character: str) -> bool:
    """Return whether a character is part of a word under whitespace tokenisation."""
    return not character.isspace()


class Words:
    """Texts tokenised into runs of characters matching ``in_word``, hashed case-insensitively.

    Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``. ``starts`` and ``ends`` are
    code point offsets into the concatenated texts, where text ``t`` begins at ``text_starts[t]``.
    """

    def __init__(self, texts: pa.Array, in_word: Callable[[str], bool]) -> None:
        strings = texts.to_pylist()
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in strings])
        )
        padding = " " * (-int(self.text_starts[-1]) % _BLOCK_SIZE)
        codes = np.frombuffer(
            " ".join(["", *strings, padding]).encode("utf-32-le"), np.uint32
        )
        char_hashes = _character_hashes(in_word)[codes]
        boundaries = np.flatnonzero(np.diff(char_hashes != 0)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        blocks = char_hashes.reshape(-1, _BLOCK_SIZE)
        offset_powers, block_powers = _powers(GOLDEN_GAMMA, len(blocks))
        blocks *= offset_powers
        blocks *= block_powers[:, None]
        self._sums = np.cumsum(char_hashes, out=char_hashes)
        self._inverse_powers = _powers(_GOLDEN_GAMMA_INVERSE, len(blocks))

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return self.hashes_between(self.starts, self.ends)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash substrings of words, each in constant time, using polynomial prefix sums."""
        offset_powers, block_powers = self._inverse_powers
        sums = self._sums[ends - 1] - self._sums[starts - 1]
        return mix64(
            sums
            * offset_powers[starts % _BLOCK_SIZE]
            * block_powers[starts // _BLOCK_SIZE]
        )


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set ``s`` is ``offsets[s]:offsets[s + 1]``, in element order."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set. Assumes that no set is empty."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def overlap(self, first: int, second: int) -> float:
        """Return the weighted intersection of two sets: the sum of element-wise minimum weights."""
        left, right = (slice(*self.offsets[i : i + 2]) for i in (first, second))
        indices = np.searchsorted(self.elements[right][:-1], self.elements[left])
        is_shared = self.elements[right][indices] == self.elements[left]
        return float(
            np.minimum(self.weights[left], self.weights[right][indices]) @ is_shared
        )


def shingle_counts(texts: pa.Array, width: int) -> WeightedSets:
    """Count the occurrences of each shingle of ``width`` words in each text.

    Texts are split on whitespace, and case is ignored. A text with fewer than ``width`` words,
    including an empty one, yields a single shingle of all its words.
    """
    words = Words(texts, is_not_space)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    text_ids, pos = enumerate_lists(lengths)
    padded[padded_offsets[text_ids] + pos] = words.hashes()
    rolling = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling *= GOLDEN_GAMMA
        rolling += padded[shift : shift + len(rolling)]

    counts = np.maximum(lengths - width + 1, 1)
    text_ids, pos = enumerate_lists(counts)
    shingles = mix64(rolling[padded_offsets[text_ids] + pos])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts).astype(np.float64)
    return WeightedSets(
        np.searchsorted(run_starts, offsets), shingles[run_starts[:-1]], weights
    )


@cache
def _character_hashes(in_word: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table of case-insensitive code point hashes, zero for non-word characters."""
    folded = np.arange(1, _CODE_POINTS + 1, dtype=np.uint64)
    characters = map(chr, range(_CASED_CODE_POINTS))
    folded[:_CASED_CODE_POINTS] = [
        ord(c.lower()[0]) + 1 if in_word(c) else 0 for c in characters
    ]
    return mix64(folded)


@lru_cache(maxsize=64)
def _powers(base: np.uint64, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of ``base`` modulo 2**64 for each in-block offset and each block start."""
    offset_powers = np.power(base, np.arange(_BLOCK_SIZE, dtype=np.uint64))
    return offset_powers, np.power(
        base, np.arange(blocks, dtype=np.uint64) * np.uint64(_BLOCK_SIZE)
    )
