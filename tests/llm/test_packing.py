"""Tests that sequence packing preserves all tokens in order and finds minimum-cost cuts."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from statframe.llm import PackingRules, assemble_sequences, jobs, pack
from statframe.llm.packing import find_min_cost_cuts
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    read_table_rows,
)

END = 2


def sort_and_validate_pieces(pieces, window: int) -> list:
    """Sort the pieces, asserting that sequences are contiguous from zero and fit in the window."""
    sorted_pieces = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    sequence_lengths = Counter()
    for piece in sorted_pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return sorted_pieces


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_cut_cost_matches_brute_force_minimum(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts) -> float:
        padding = [8 - (end - start) for start, end in pairwise(cuts)]
        total = sum(padding) + sum(penalties[positions.index(cut)] for cut in cuts)
        return total if min(padding) >= 0 else np.inf

    inner_positions = positions[1:-1]
    subsets = (
        subset
        for size in range(len(positions))
        for subset in combinations(inner_positions, size)
    )
    min_cost = min(compute_cost([0, *subset, positions[-1]]) for subset in subsets)
    assert compute_cost(find_min_cost_cuts(positions, penalties, 8)) == min_cost


def test_edge_cases_round_trip_in_order_regardless_of_partitioning(odd, lexicon):
    rules = PackingRules(window=50, run_windows=1)
    pieces = pack(odd, lexicon, END, rules).collect()
    restored = []
    for piece in sort_and_validate_pieces(pieces, 50):
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())

    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    assert_rows_equal(
        restored,
        [
            (doc_id, [*ids, END])
            for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        ],
    )
    assert [doc_id for doc_id, _ in restored] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert_rows_equal(pack(odd.repartition(3), lexicon, END, rules), pieces)


def test_pads_to_cut_at_document_or_sentence_boundaries(spark, lexicon):
    texts = ["one two three four five", "a b c. d e f g. h i j k l."]
    pieces = pack(
        documents(spark, enumerate(texts)), lexicon, END, PackingRules(window=10)
    )
    layout = pieces.select("doc_id", "start", "length", "sequence_id")
    assert_rows_equal(layout, [(0, 0, 6, 0), (1, 0, 9, 1), (1, 9, 7, 2)])

    first_ids, second_ids = reference_token_ids(texts)
    sequences = [
        [*first_ids, END, 7, 7, 7, 7],
        [*second_ids[:9], 7],
        [*second_ids[9:], END, 7, 7, 7],
    ]
    expected = [(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(sequences)]
    assert_rows_equal(
        assemble_sequences(pieces, 10, pad_id=7).select("sequence_id", "ids"), expected
    )


def test_empty_input_returns_no_rows(no_documents, lexicon):
    assert pack(no_documents, lexicon, END).isEmpty()


def test_job_packs_every_token_once_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = {
        doc_id: np.array([*ids, END], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = sort_and_validate_pieces(
        jobs.document_pieces(spark, sample_dir).collect(), 4096
    )
    packed_counts = Counter()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert packed_counts.total() > 0.985 * 4096 * (pieces[-1].sequence_id + 1)
