"""Tests that the Feistel shuffle used for sharding is a reproducible bijection."""

from __future__ import annotations

import struct
from collections import defaultdict
from math import ceil, sqrt

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from statframe.llm import Permutation, assign_shards, jobs, write_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_table_rows


def brute_force_position(index: int, size: int, seed: int) -> int:
    width = ceil(sqrt(size))
    moduli = (ceil(size / width), width)
    halves = list(divmod(index, width))
    while True:
        for round_index in range(8):
            state = 42
            for value in (seed, round_index, halves[1 - round_index % 2]):
                state = xxhash.xxh64_intdigest(struct.pack("<q", value), state)
            signed_hash = state - (state >> 63 << 64)
            halves[round_index % 2] = (halves[round_index % 2] + signed_hash) % moduli[
                round_index % 2
            ]
        if (position := halves[0] * width + halves[1]) < size:
            return position


@pytest.mark.parametrize("size", [1, 2, 3, 7, 13, 100, 1057])
def test_permutation_is_a_bijection_with_an_inverse(spark, size):
    permutation = Permutation(size, seed=5)
    permuted = spark.range(size).withColumn("to", permutation.apply(col("id")))
    rows = permuted.withColumn("back", permutation.invert(col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert_rows_equal(
        rows, [(i, brute_force_position(i, size, 5), i) for i in range(size)]
    )


def test_permutation_scales_to_a_trillion_rows_without_materialising_them(spark):
    size = 10**12 + 7
    permuted = spark.range(size - 3, size).withColumn(
        "to", Permutation(size).apply(col("id"))
    )
    assert_rows_equal(
        permuted, [(i, brute_force_position(i, size, 0)) for i in range(size - 3, size)]
    )


def test_edge_cases_get_contiguous_slots_regardless_of_partitioning(odd):
    sharded = assign_shards(odd.withColumn("slot", lit("replaced")), 5)
    assert_rows_equal(sharded.drop("shard", "slot"), odd)
    expected = [divmod(position, 5) for position in range(len(EDGE_CASE_DOCUMENTS))]
    assert_rows_equal(sharded.select("slot", "shard"), expected)
    assert_rows_equal(assign_shards(odd.repartition(3), 5), sharded)
    assert not assign_shards(odd, 5, seed=1).exceptAll(sharded).isEmpty()


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 4).isEmpty()


def test_written_shards_are_sorted_by_slot_for_identical_rows(spark, tmp_path):
    identical_rows = spark.range(3000).select(lit(1).alias("doc_id"))
    write_shards(assign_shards(identical_rows, 3), f"{tmp_path}/s")
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("s/shard=*/*.parquet")):
        slots_by_shard[file.parent.name] += pq.read_table(file)["slot"].to_pylist()
    assert list(slots_by_shard.values()) == [list(range(1000))] * 3


def test_job_assigns_shards_by_permuted_row_number(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()) + 16,
            *divmod(brute_force_position(row_number, len(rows), 0), 40),
        )
        for row_number, (doc_id, text) in enumerate(rows)
    ]
    actual = jobs.document_shards(spark, sample_dir)
    assert_rows_equal(actual.select("doc_id", "size", "slot", "shard"), expected)
