"""Tests that token length histogram statistics match those computed from the raw lengths."""

from __future__ import annotations

import pytest

from statframe.llm import jobs, length_histogram, length_quantiles, truncated_totals
from statframe.llm.token_counts import with_suffix_sums
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, reference_token_ids, read_table_rows


def brute_force_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            lengths.count(length),
            length * lengths.count(length),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for length in set(lengths)
    ]


def test_histogram_matches_brute_force_on_edge_cases(odd, lexicon):
    lengths = [
        len(ids) for ids in reference_token_ids(text for _, text in EDGE_CASE_DOCUMENTS)
    ]
    assert_rows_equal(length_histogram(odd, lexicon), brute_force_histogram(lengths))


def test_job_counts_every_document(spark, sample_dir):
    texts = [text for (text,) in read_table_rows(sample_dir, "documents", "text")]
    lengths = [len(ids) for ids in reference_token_ids(texts)]
    assert_rows_equal(
        jobs.document_lengths(spark, sample_dir), brute_force_histogram(lengths)
    )


def test_computes_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = sorted([0, 0, *(i**3 for i in range(2, 90))])
    counts = from_local(
        spark, [(n, 1) for n in lengths], "n_tokens long, documents long"
    )
    histogram = with_suffix_sums(counts)
    ranks = {0.0: 1, 0.1: 9, 0.7: 63, 0.701: 64, 1.0: 90}
    expected = [(probability, lengths[rank - 1]) for probability, rank in ranks.items()]
    assert_rows_equal(length_quantiles(histogram, list(ranks)), expected)

    def compute_expected_totals(limit: int) -> tuple:
        retained_tokens = sum(min(n, limit) for n in lengths)
        return (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained_tokens,
            retained_tokens,
        )

    limits = [0, 8, 9, 4096, 100_000, 10**10]
    assert_rows_equal(
        truncated_totals(histogram, limits), map(compute_expected_totals, limits)
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        length_quantiles(histogram, [50])


def test_empty_corpus_returns_null_quantiles_and_zero_totals(no_documents, lexicon):
    histogram = length_histogram(no_documents, lexicon)
    assert histogram.isEmpty()
    assert_rows_equal(length_quantiles(histogram, [0.5]), [(0.5, None)])
    assert_rows_equal(truncated_totals(histogram, [8]), [(8, 0, 0, 0)])
