"""Tests for consistent weighted sampling fingerprints and their expected collision rates."""

from __future__ import annotations

import struct
from collections import Counter
from math import floor, log

import pytest
import xxhash

from statframe.llm import fingerprint, likeness
from statframe.llm.__main__ import main
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generalised_jaccard,
    generate_text,
)


def hash_values(*values: int) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(struct.pack("<Q", value), state)
    return state


def uniform(bits: int, shift: int, width: int) -> float:
    return ((bits >> shift) % 2**width + 0.5) / 2**width


def brute_force_fingerprint(text: str | None, num_samples: int) -> str:
    """Compute a reference fingerprint by evaluating every term for every sample."""

    def draw_sample(word: bytes, weight: int, sample_index: int) -> tuple[float, int]:
        first_hash = hash_values(xxhash.xxh64_intdigest(word, 42) ^ sample_index)
        second_hash = hash_values(first_hash)
        step = -log(uniform(first_hash, 0, 32) * uniform(first_hash, 32, 32))
        rate = -log(uniform(second_hash, 0, 24) * uniform(second_hash, 24, 24))
        phase = uniform(second_hash, 48, 16)
        level = floor(log(weight) / step + phase)
        return (
            log(rate) - step * (level - phase + 1),
            hash_values(first_hash, level) % 2**16,
        )

    terms = Counter((text or "").lower().encode().split()).items()
    samples = (
        min((draw_sample(*term, k) for term in terms), default=(0, 0))
        for k in range(num_samples)
    )
    return "".join(f"{sample_hash:04x}" for _, sample_hash in samples)


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((seed, generate_text(seed, 300)) for seed in range(10, 30)),
    ]
    expected = [(doc_id, brute_force_fingerprint(text, 16)) for doc_id, text in rows]
    assert_rows_equal(fingerprint(documents(spark, rows), samples=16), expected)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    # All three variants contain the same words and differ only in their weights.
    weights = [(9, 5, 1, 1, 2), (7, 5, 2, 1, 2), (1, 2, 8, 1, 9)]
    rows = [
        (
            3 * trial + variant,
            "".join(f"w{trial}x{word} " * n for word, n in enumerate(counts)),
        )
        for trial in range(150)
        for variant, counts in enumerate(weights)
    ]
    fingerprints = dict(fingerprint(documents(spark, rows)).collect())
    for variant in (1, 2):
        pairs = [
            (fingerprints[3 * trial], fingerprints[3 * trial + variant])
            for trial in range(150)
        ]
        similarities = (
            from_local(spark, pairs, "a string, b string")
            .select(likeness("a", "b"))
            .toDF("x")
        )
        expected = generalised_jaccard(
            *(Counter(dict(enumerate(weights[i]))) for i in (0, variant))
        )
        assert similarities.groupBy().avg().first()[0] == pytest.approx(
            expected, abs=0.015
        )


def test_similarity_compares_whole_samples_and_propagates_nulls(spark):
    pairs = from_local(
        spark, [("0001abcd", "0002abcd"), ("0001", None)], "a string, b string"
    )
    assert_rows_equal(pairs.select(likeness("a", "b")), [(0.5,), (None,)])


def test_preserves_conflicting_key_columns_on_empty_input(no_documents):
    fingerprints = fingerprint(no_documents, ["weight", "content"])
    assert fingerprints.columns == ["weight", "content", "fingerprint"]
    assert fingerprints.isEmpty()


def test_job_runs_from_the_command_line(spark, tmp_path):
    documents(spark, [(1, "a b a")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_fingerprints", str(tmp_path), f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, brute_force_fingerprint("a b a", 64))],
    )
