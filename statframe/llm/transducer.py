"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2000).

Each arc consumes one byte and emits the common id prefix of all words reachable through it.
Equivalent states are merged, so words share both suffixes and prefixes. The arcs are stored in a
flat table that is read directly from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from statframe.llm.ragged import string_buffers, concat_lists

_END_OF_WORD = 256
_NUM_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


class Transducer:
    """Finite-state transducer with ``arcs`` sorted by ``key``, which is ``state * 257 + label``.

    The last row is a sentinel: it bounds every search, and its target is the start state.
    """

    def __init__(self, arcs: pa.RecordBatch) -> None:
        self.arcs = arcs
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that accepts exactly the given words."""
        states: dict[tuple, int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                subtree = list(group)
                prefix = commonprefix([ids for _, ids in subtree])
                target = (
                    0
                    if label == _END_OF_WORD
                    else build_state(subtree, depth + 1, len(prefix))
                )
                arcs.append((label, target, prefix[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        words = sorted(
            ((*word, _END_OF_WORD), tuple(ids)) for word, ids in ids_by_word.items()
        )
        start_state = build_state(words, 0, 0)
        rows = [
            (state * _NUM_LABELS + label, target, output)
            for arcs, state in states.items()
            for label, target, output in arcs
        ]
        rows.append((len(states) * _NUM_LABELS, start_state, ()))
        return cls(
            pa.record_batch([list(column) for column in zip(*rows)], schema=_ARC_SCHEMA)
        )

    @property
    def state_count(self) -> int:
        """The number of states, including the final state."""
        return int(self._keys[-1]) // _NUM_LABELS

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their token ids, using a vectorized traversal."""
        offsets, data = string_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        sentinel = len(self._keys) - 1
        matched_arcs = np.full(len(labels), sentinel, np.int32)
        positions = offsets[:-1]
        arcs = np.full(len(positions), sentinel)
        while len(positions):
            lookup_keys = (
                self._targets[arcs].astype(np.int64) * _NUM_LABELS + labels[positions]
            )
            arcs = np.searchsorted(self._keys, lookup_keys)
            found = self._keys[arcs] == lookup_keys
            matched_arcs[positions[found]] = arcs[found]
            active = found & (labels[positions] != _END_OF_WORD)
            positions = positions[active] + 1
            arcs = arcs[active]

        accepted = matched_arcs[offsets[1:] - 1] != sentinel
        in_accepted_word = np.repeat(accepted, np.diff(offsets))
        word_ends = np.flatnonzero(labels[in_accepted_word] == _END_OF_WORD) + 1
        outputs = self.arcs["output"].take(matched_arcs[in_accepted_word])
        return accepted, concat_lists(outputs, np.concatenate([[0], word_ends]))
