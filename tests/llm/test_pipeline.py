"""End-to-end tests that the packed output reflects every pipeline stage, including on edge cases."""

from __future__ import annotations

import pytest

import corpus_pipeline
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    generate_text,
    with_toxic_words,
)


@pytest.mark.parametrize("filled", [True, False])
def test_packs_only_non_toxic_deduplicated_documents(spark, tmp_path, filled):
    clean = [(100 + seed, generate_text(seed, 80)) for seed in range(1, 400)]
    toxic = [
        (1000 + seed, with_toxic_words(generate_text(seed, 80), seed))
        for seed in range(500, 560)
    ]
    exact_duplicates = [
        (doc_id + 2000, text.replace(" ", "\n ")) for doc_id, text in clean[:20]
    ]
    near_duplicates = [
        (doc_id + 3000, f"{text} and more") for doc_id, text in clean[10:40]
    ]
    rows = (
        [*clean, *toxic, *exact_duplicates, *near_duplicates, *EDGE_CASE_DOCUMENTS]
        if filled
        else []
    )
    labels = [(doc_id, int(doc_id >= 1000)) for doc_id, _ in (*clean, *toxic[:45])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = from_local(spark, labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    expected_docs = (
        [*clean, *(EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 7, 8, 9, 10, 11))]
        if filled
        else []
    )
    lengths = [
        len(ids) + 1 for ids in reference_token_ids(text for _, text in expected_docs)
    ]
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    assert_rows_equal(
        first_pieces.select("doc_id", "doc_tokens"),
        zip((doc_id for doc_id, _ in expected_docs), lengths),
    )
