"""Tests that WARC payloads round-trip in chunks of bounded size. The pages are synthetic."""

from __future__ import annotations

import gzip
import io
import shutil
import tracemalloc
from datetime import datetime, timezone
from hashlib import sha256
from itertools import repeat

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from statframe.llm import jobs, page_chunks, read_archives, write_archives
from statframe.llm.jobs_sql import PAGE_ARCHIVE_SQL
from statframe.llm.warc_format import (
    CorruptRecordError,
    Header,
    read_records,
    write_record,
)
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, run_sql, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 40
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\nWARC-Payload-Digest: sha1:X\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def resource(size: int, digest: str | None = None) -> Header:
    return Header(
        "<a>", "resource", "2024-01-01T00:00:00Z", *[None] * 3, digest, None, b"", size
    )


def assert_job_output(spark, data_dir) -> None:
    expected = run_sql(
        PAGE_ARCHIVE_SQL, pages=pq.read_table(f"{data_dir}/pages.parquet")
    )
    actual: pa.Table = jobs.page_archive(spark, str(data_dir)).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_job_output(spark, sample_dir)


@pytest.mark.parametrize("filled", [True, False])
def test_job_matches_reference_sql_on_edge_case_and_empty_tables(
    spark, tmp_path, filled
):
    rows = [(page_id, None, text) for page_id, text in EDGE_CASE_DOCUMENTS]
    rows += [
        (page_id, "http://a.test/\r\nX: é", RECORD_LIKE_PAYLOAD)
        for page_id in (9, None, 8, 8)
    ]
    rows += [(page_id, "", "x" * size) for page_id in (20, 21) for size in (99, 100)]
    pages_df = with_conflicting_columns(
        from_local(spark, rows if filled else [], PAGE_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_job_output(spark, tmp_path)


def test_chunks_have_cumulative_digests_and_can_be_rearchived(spark, tmp_path):
    payloads = {
        str(page_id): f"{page_id}{RECORD_LIKE_PAYLOAD}".encode() for page_id in range(6)
    }
    rows = [(int(page_id), "u", data.decode()) for page_id, data in payloads.items()]
    pages_df = from_local(spark, rows, PAGE_SCHEMA)
    chunks_df = page_chunks(
        pages_df, datetime(2024, 2, 29, tzinfo=timezone.utc), chunk_bytes=7
    )
    assert write_archives(chunks_df, f"{tmp_path}/a folder", file_bytes=1).count() == 6
    write_archives(
        read_archives(spark, f"{tmp_path}/a folder", 9).repartition(5), f"{tmp_path}/b"
    )

    def build_expected_chunk(page_id: str, index: int) -> tuple:
        prefix = payloads[page_id][: 50 * index + 50]
        metadata = len(prefix), sha256(prefix).hexdigest(), index == 2
        return page_id, "2024-02-29T00:00:00Z", index, prefix[50 * index :], *metadata

    actual_df = read_archives(spark, f"{tmp_path}/b", chunk_bytes=50)
    expected = [
        build_expected_chunk(page_id, index)
        for page_id in payloads
        for index in range(3)
    ]
    assert_rows_equal(
        actual_df.select("page_id", "date", *actual_df.columns[-5:]), expected
    )


def test_ignores_orphaned_files_and_rejects_overwriting_committed_output(
    spark, tmp_path
):
    chunks_df = page_chunks(from_local(spark, [(1, "u", "x")], PAGE_SCHEMA))
    write_archives(chunks_df, str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).endswith(
        b"Content-Length: 1\r\n\r\nx\r\n\r\n"
    )
    shutil.copy(file, tmp_path / "lost.warc.gz")
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_archives(chunks_df, str(tmp_path))


def test_reads_third_party_warc_files(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    actual_df = read_archives(spark, str(tmp_path)).select("record_type", "data")
    assert_rows_equal(actual_df, [("warcinfo", b"hi"), ("response", b"body")] * 2)


# These corruptions are synthetic test cases.
@pytest.mark.parametrize(
    "old, new",
    [(b"body", b"bodY"), (b"dy\r\n\r\n", b""), (b"WARC/", b"WORK/"), (b": 4", b": -4")],
)
def test_corrupt_record_raises_error(old, new):
    stream = io.BytesIO()
    write_record(
        stream, resource(4, f"sha256:{sha256(b'body').hexdigest()}"), [b"bo", b"dy"], 1
    )
    corrupted = gzip.decompress(stream.getvalue()).replace(old, new)
    with pytest.raises(CorruptRecordError):
        list(read_records(io.BytesIO(corrupted), 3))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    size, block = 100 << 20, bytes(1 << 16)
    tracemalloc.start()
    try:
        with open(tmp_path / "huge.warc.gz", "wb") as stream:
            write_record(stream, resource(size), repeat(block, size // len(block)), 1)
        with gzip.open(tmp_path / "huge.warc.gz") as stream:
            assert (
                sum(len(chunk.data) for _, chunk in read_records(stream, len(block)))
                == size
            )
        assert tracemalloc.get_traced_memory()[1] < size / 20
    finally:
        tracemalloc.stop()
