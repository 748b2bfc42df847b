"""Tests that near-duplicate clusters match the connected components of an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statframe.llm import drop_near_duplicates, jobs, near_dedup, near_duplicates
from statframe.llm.components import connected_components
from statframe.llm.darts import dart_minhash_signatures
from statframe.llm.words import WeightedSets, shingle_counts
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generalised_jaccard,
    generate_text,
    count_shingles,
    read_table_rows,
)


def brute_force_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows) -> list[tuple]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b) for a, b in pairs if generalised_jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    roots = brute_force_connected_components(shingles, edges)
    sizes = Counter(roots.values())
    return [
        (doc_id, root, sizes[root], doc_id == root) for doc_id, root in roots.items()
    ]


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate copies near the similarity threshold, sliding windows and texts with a long shared prefix."""
    rng = random.Random(1)
    base_words = generate_text(1, 200).split()
    chain_words = generate_text(2, 700).split()

    def mutate_text(num_edits: int) -> str:
        edit_indices = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            str(rng.random()) if i in edit_indices else w
            for i, w in enumerate(base_words)
        )

    texts = [mutate_text(i % 9) for i in range(90)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 15)]
    texts += [
        f"{generate_text(3, 150)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(5, 65)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aA b\né😀", max_size=40), min_size=2, max_size=3),
    st.integers(1, 5),
)
def test_shingle_totals_and_overlap_match_reference(texts, width):
    actual = shingle_counts(pa.array(texts), width)
    expected = [count_shingles(t, width) for t in texts]
    assert actual.totals().tolist() == [counts.total() for counts in expected]
    assert actual.overlap(0, 1) == (expected[0] & expected[1]).total()


@pytest.mark.parametrize(
    "elements, scale", [(1, 1.0), (30, 0.01), (30, 500.0), (60_000, 1.0)]
)
def test_dart_minhash_collision_rate_matches_generalised_jaccard_similarity(
    elements, scale
):
    rng = np.random.default_rng(elements)
    weights_a = rng.exponential(scale, elements)
    weights_b = weights_a * rng.uniform(0.3, 2.5, elements)
    element_ids = np.arange(elements, dtype=np.uint64)
    hashes = np.tile(rng.permutation(element_ids) * np.uint64(2**40 + 15), 2)
    sets = WeightedSets(
        np.arange(3) * elements, hashes, np.concatenate([weights_a, weights_b])
    )
    signature_a, signature_b = dart_minhash_signatures(sets, 8000)
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(seed, 3**seed) for seed in range(8)])
    batched = dart_minhash_signatures(shingle_counts(texts, 5), 192)
    unbatched = [
        dart_minhash_signatures(shingle_counts(texts[i : i + 1], 5), 192)
        for i in range(8)
    ]
    np.testing.assert_array_equal(batched, np.vstack(unbatched))


def test_connected_components_handle_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400)), (77, 77)]
    roots = brute_force_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(from_local(spark, edges, "a long, b long"))
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_clusters_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_WEIGHT", 1000)
    rows = generate_near_duplicate_corpus()
    actual = near_duplicates(documents(spark, rows)).drop("text_sha256")
    assert_rows_equal(actual, brute_force_clusters(rows))


def test_dedup_keeps_one_unmodified_row_per_cluster_on_edge_cases(spark, any_limits):
    words = [f"w{i}" for i in range(14)]
    # A shingle overlap of 8/10 is exactly at the threshold; 7/9 is below it.
    at_threshold = [(10, " ".join(words)), (11, " ".join(words[:12]).upper())]
    below_threshold = [(12, " x".join(words[:13])), (13, " x".join(words[:11]))]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, EDGE_CASE_DOCUMENTS[-1][1] + " more"),
        at_threshold[0],
        *at_threshold,
        *below_threshold,
    ]
    expected = [
        *(rows[i] for i in (0, 3, 7, 8, 9, 10, 11)),
        at_threshold[0],
        *below_threshold,
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert near_duplicates(no_documents).isEmpty()


def test_job_matches_brute_force_clusters(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.document_near_copies(spark, sample_dir), brute_force_clusters(rows)
    )
