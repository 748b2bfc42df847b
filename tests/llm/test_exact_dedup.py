"""Tests for exact deduplication, including bucket splits, hash collisions and failed batches."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from statframe.llm import HashIndex, drop_exact_duplicates, exact_duplicates, jobs
from statframe.llm.exact_dedup import BucketDirectory
from statframe.llm.jobs_sql import DOCUMENT_DUPLICATES_SQL
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, run_sql

SKEWED_DOCUMENTS = [
    (i, "hot" if i % 3 == 0 else generate_text(i % 70, 12)) for i in range(300)
]


def compute_expected(docs):
    return run_sql(DOCUMENT_DUPLICATES_SQL, documents=docs.toArrow())


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory()
    directory.split(1)
    directory.split(0b11, times=2)
    assert directory.slots == [0b10] * 4 + [0b1100, 0b1101, 0b1110, 0b1111]
    directory.split(0b10)
    assert (directory.depth, directory.slots[:4]) == (3, [0b100, 0b100, 0b101, 0b101])


def test_exact_duplicates_match_sql_on_edge_cases(spark):
    variants = enumerate(
        ["a b", "a\x0b\x0c b", "a \tb", " a b", "a b", "a\x1cb", "A b"], start=10
    )
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *variants])
    assert_rows_equal(exact_duplicates(docs), compute_expected(docs))


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (7, "x y"), (7, "x y"), (7, "x  y")]
    expected = [rows[i] for i in (0, 2, 3, 7, 8, 9, 10, 11, 14)]
    assert_rows_equal(
        drop_exact_duplicates(documents(spark, rows)), documents(spark, expected)
    )


@pytest.mark.parametrize("key_bits", [64, 3])
def test_bucket_splits_and_hash_collisions_do_not_affect_results(
    spark, tmp_path, key_bits
):
    docs = documents(spark, SKEWED_DOCUMENTS)
    index = HashIndex(spark, str(tmp_path), 250, key_bits)
    assert_rows_equal(index.add(docs), compute_expected(docs))
    assert index.directory().depth >= (5 if key_bits == 64 else 2)
    longest_chain = index.entries().agg(F.max("link")).first()[0]
    assert (longest_chain > 1) == (key_bits == 3)


def test_incremental_batches_rewrite_only_affected_buckets(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1200)
    index.add(documents(spark, SKEWED_DOCUMENTS[:30]))
    initial_depth = index.directory().depth
    index.add(documents(spark, SKEWED_DOCUMENTS[30:]))
    directory_before = index.directory()
    assert directory_before.depth > initial_depth

    actual = index.add(documents(spark, [(1000, "hot")])).drop("text_sha256")
    assert_rows_equal(actual, [(1000, 0, 101, False)])
    assert (
        len(index.directory().batches.items() - directory_before.batches.items()) == 1
    )
    assert_rows_equal(index.entries().agg(count("*"), F.sum("group_size")), [(71, 301)])


def test_failed_batch_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = HashIndex(spark, str(tmp_path))
    write_buckets = HashIndex._write_buckets
    index.add(documents(spark, [(1, "a")]))

    def write_then_fail(*args):
        write_buckets(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(HashIndex, "_write_buckets", write_then_fail)
        index.add(documents(spark, [(2, "a")]))
    assert index.add(documents(spark, [(2, "a")])).first().group_size == 2


def test_empty_input_returns_no_rows(no_documents):
    assert drop_exact_duplicates(no_documents).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        DOCUMENT_DUPLICATES_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    actual = jobs.document_copies(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)
