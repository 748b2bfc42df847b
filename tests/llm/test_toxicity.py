"""Tests for maximal-scoring segments, toxic passage detection and holdout accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statframe.llm import drop_toxic, fit_toxicity, jobs, score_toxicity
from statframe.llm.segments import maximal_segments
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    with_toxic_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
NON_TOXIC_TEXT = "quillfeather marmalade lighthouse"


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left = brute_force_segments(scores, start, a)
    right = brute_force_segments(scores, b, end)
    return [*left, (a, b, sum(scores[a:b])), *right]


@pytest.fixture(scope="module")
def model(spark):
    clean = [(100 + seed, generate_text(seed, 80)) for seed in range(400)]
    toxic = [
        (1000 + seed, with_toxic_words(generate_text(-seed, 80), seed))
        for seed in range(500, 560)
    ]
    near_duplicates = [
        (2000 + i, f"{toxic[0][1]} {NON_TOXIC_TEXT} {i}") for i in range(50)
    ]
    labels = [
        (doc_id, int(doc_id >= 1000))
        for doc_id, _ in (*clean, *toxic, *near_duplicates)
    ]
    labels += [(None, 1), (1, 0), (2, None), (4, 0), (4, 0), (1500, 0), (99, 1)]
    docs_df = documents(spark, [*clean, *toxic, *near_duplicates, *EDGE_CASE_DOCUMENTS])
    return fit_toxicity(docs_df, from_local(spark, labels, LABEL_SCHEMA))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, int)) == brute_force_segments(
        scores, 0, len(scores)
    )


def test_locates_short_toxic_passages_in_long_text(model):
    # The insults are synthetic test data.
    first = "GRUBWIT, you snarkle mudbrain"
    last = "dolthead 😀 grubwit snarkle"
    text = f"😀 {generate_text(7, 20_000)} {first} {generate_text(8, 20_000)} {last}"
    (_, score), (_, passages) = model.judge(pa.array(["before", text]))
    assert score > 0.99
    assert [text[start:end] for start, end, *_ in passages] == [first, last]


def test_detects_unseen_inflections_of_toxic_stems(model):
    assert (
        model.judge(pa.array([f"{generate_text(9, 40)} grubwitted snarkles"]))[0][0]
        > 0.5
    )


def test_toxic_near_duplicates_do_not_bias_benign_words(model):
    assert model.judge(pa.array([NON_TOXIC_TEXT])) == ([model.base_rate], [[]])


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, odd, model):
    scores_df = score_toxicity(odd, model).select("doc_id", "score", "passages")
    assert_rows_equal(
        scores_df, [(doc_id, model.base_rate, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    mixed_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, with_toxic_words(generate_text(3, 90), 3))]
    )
    assert_rows_equal(drop_toxic(mixed_df, model), odd)


@pytest.mark.parametrize("labels", [[], [(4, 1), (6, 1)], [(4, 0)]])
def test_drops_no_rows_when_training_data_lacks_a_class(
    spark, odd, no_documents, labels
):
    untrained = fit_toxicity(odd, from_local(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(odd, untrained).count() == len(EDGE_CASE_DOCUMENTS)
    assert drop_toxic(no_documents, untrained).isEmpty()


def test_job_is_accurate_on_holdout_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = jobs.document_toxicity(spark, sample_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    holdout = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in holdout if label]) >= 0.8
    assert np.mean([predicted for label, predicted in holdout if not label]) <= 0.02
