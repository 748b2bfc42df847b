"""Read and write web archives as a chunk table with one row per ``(record_id, chunk_no)``.

Each row holds its record's header and a size-limited chunk of the payload. Tasks stream between
these rows and ``.warc.gz`` files while keeping a running digest, so a record need not fit in task
memory. The files must be accessible to both Spark and ``pyarrow.fs``.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    md5,
    nvl,
    nvl2,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statframe.llm.corpus import nulls_last_sort_key, text_or_empty
from statframe.llm.ordering import materialize_with_row_ids
from statframe.llm.skew import aggregate_by_key
from statframe.llm.tasks import map_batches
from statframe.llm.warc_format import Header, read_records, write_record
from statframe.sources.filesystem import arrow_uri, exists, make_folder, qualify_path
from statframe.sources.workspace import checkpoint_to_parquet

CHUNK_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_BUFFER_BYTES = 1 << 20
_MANIFEST_SCHEMA = "path string, records bigint, bytes bigint"
_CHUNK_TABLE_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, page_id string, "
    "refers_to string, declared_digest string, content_type string, http_head binary, "
    "stored_bytes bigint, chunk_no bigint, data binary, bytes_so_far bigint, "
    "digest_so_far string, last boolean"
)
_HTML_RESPONSE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table, ready to write, with one record per ``(page_id, url, html)`` row.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes a response
    record and the rest, including exact duplicate rows, become revisit records. Null ids sort last
    and ties are broken by ascending url. A null url is written as ``about:blank``. Other columns
    are ignored, and empty input produces no records.

    Each distinct payload is shuffled once, and the chunks of a record are contiguous.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    is_large = col("size") >= min_revisit_bytes
    inline_payload = when(~is_large, col("payload"))
    indexed_df = materialize_with_row_ids(
        hashed_df.withColumn("payload", inline_payload), "pages"
    )
    first_page = F.min(nulls_last_sort_key("page_id", "url", "serial", "size"))
    originals = aggregate_by_key(
        indexed_df.where(is_large), "digest", first=first_page
    ).select("digest", "first.*")
    payloads = (
        hashed_df.where(is_large).select("digest", "payload").dropDuplicates(["digest"])
    )
    responses = payloads.join(originals.drop("missing"), "digest")
    joined_df = indexed_df.join(
        originals.selectExpr("digest", "serial AS original"), "digest", "left"
    )
    remaining_df = joined_df.where("NOT serial <=> original")
    records = responses.unionByName(remaining_df, allowMissingColumns=True)

    run_id = uuid4().hex
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    body = nvl("payload", lit(b""))
    http_head = concat(lit(_HTML_RESPONSE), col("size"), lit("\r\n\r\n"))
    chunk_starts = sequence(lit(1), greatest(length(body), lit(1)), lit(chunk_bytes))
    return records.select(
        "*", posexplode(chunk_starts).alias("chunk_no", "start")
    ).select(
        _record_id(run_id, "serial").alias("record_id"),
        nvl2("original", lit("revisit"), lit("response")).alias("record_type"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        nvl("url", lit("about:blank")).alias("target_uri"),
        col("page_id").cast("string"),
        _record_id(run_id, "original").alias("refers_to"),
        concat(lit("sha256:"), "digest").alias("declared_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        http_head.cast("binary").alias("http_head"),
        length(body).cast("bigint").alias("stored_bytes"),
        col("chunk_no").cast("bigint"),
        substring(body, col("start"), chunk_bytes).alias("data"),
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    file_bytes: int = 256 << 20,
    gzip_level: int = 3,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files and return the ``(path, records, bytes)`` manifest.

    Chunks are repartitioned and sorted by record unless ``in_order`` is set. Output rolls over to a
    new file at the first record boundary at or past ``file_bytes``. Each task attempt writes
    uniquely named files, and only files from committed attempts are listed in ``folder/manifest``,
    so losing an executor neither duplicates nor drops records. Fails if the manifest exists.
    """
    spark = chunks.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = groupby(_rows(batches), lambda row: Header(*row[:-1]))
        for first_record in records:
            path = f"{folder}/{uuid4().hex}.warc.gz"
            file_system, fs_path = fs.FileSystem.from_uri(arrow_uri(path))
            with file_system.open_output_stream(fs_path, None, _BUFFER_BYTES) as stream:
                for count, (header, rows) in enumerate(
                    chain([first_record], records), start=1
                ):
                    write_record(stream, header, (row[-1] for row in rows), gzip_level)
                    if (size := stream.tell()) >= file_bytes:
                        break
            yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})

    manifest = map_batches(
        chunks.select(*Header._fields, "data"), write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the WARC files in ``folder`` into a chunk table, using its manifest if it has one.

    Chunks are numbered from 0, and a record with no payload has one chunk. ``bytes_so_far`` and
    ``digest_so_far`` are cumulative through the end of each chunk, so in the ``last`` chunk they
    cover the whole payload. A truncated record or a SHA-256 mismatch fails the job.
    """
    if exists(spark, f"{folder}/manifest"):
        files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    else:
        files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_TABLE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _rows(batches):
            file_system, fs_path = fs.FileSystem.from_uri(arrow_uri(path))
            with io.BufferedReader(
                file_system.open_input_stream(fs_path), _BUFFER_BYTES
            ) as stream:
                rows, buffered_bytes = [], 0
                for header, chunk in read_records(stream, chunk_bytes):
                    rows.append(header + chunk)
                    buffered_bytes += (
                        _ROW_BYTES + len(header.http_head) + len(chunk.data)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield _to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield _to_record_batch(rows, schema)

    paths = files.select("path")
    return map_batches(
        paths.repartitionByRange(paths.count() + 1, "path"),
        read_partition,
        _CHUNK_TABLE_SCHEMA,
    )


def record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from :func:`read_archives`, with revisit records resolved.

    ``payload_bytes`` and ``payload_digest`` describe the full payload as read. For a revisit, they
    come from the record of the page ``refers_to_page``, and are null if that record is missing.
    """
    header_cols = ["record_id", "record_type", "page_id", "target_uri", "refers_to"]
    last_chunks = chunks.where("last").select(
        *header_cols, "chunk_no", "bytes_so_far", "digest_so_far"
    )
    records = checkpoint_to_parquet(last_chunks, "records")
    is_revisit = col("record_type") == "revisit"
    payload_records = records.where(~is_revisit).selectExpr(
        "record_id AS holder",
        "page_id AS holder_page",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    payload_record_id = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    return (
        records.withColumn("holder", payload_record_id)
        .join(payload_records, "holder", "left")
        .select(
            *header_cols,
            when(is_revisit, col("holder_page")).alias("refers_to_page"),
            (col("chunk_no") + 1).alias("chunks"),
            "payload_bytes",
            "payload_digest",
        )
    )


def _record_id(run_id: str, row_id_col: str) -> Column:
    """Derive a deterministic UUID, so a record and its revisits can compute it independently.

    The result is null where ``row_id_col`` is null.
    """
    digest = md5(concat(lit(run_id), col(row_id_col)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 128).columns)
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
