"""Write folders of UTF-8 text files and read them as DataFrames of numbered lines.

Files are written, listed and read on the executors through ``pyarrow.fs``, which scales to one
file per table row.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    least,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    url_decode,
    when,
)

from statframe import limits
from statframe.functions.names import col
from statframe.functions.text import BYTE_ORDER_MARK
from statframe.session import shuffle_partitions, estimate_task_count
from statframe.sources import filesystem
from statframe.sources.workspace import checkpoint_to_parquet

_FILES_PER_FOLDER = 1000
_COMPRESSED = r"\.(gz|bz2|lz4|zst)$"
# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 1 << 16
_BYTES_PER_TASK = 1 << 27
_BATCH_BYTES = 1 << 20


def write_text_files(df: DataFrame, folder: str, key_col: str, content_col: str) -> int:
    """Write each non-null ``content_col`` value verbatim to a file named after its unique key.

    Returns the number of files written. Tasks write through ``pyarrow.fs`` because Spark's text
    writer would add a trailing line feed and a folder per file. Each file is moved into place
    when complete, and task retries are idempotent: they write the same bytes to the same path.
    """
    spark = df.sparkSession
    if filesystem.has_data_files(spark, folder):
        raise FileExistsError(f"{folder} already holds data")
    filesystem.make_folder(spark, folder)
    root_uri = filesystem.arrow_uri(filesystem.qualify_path(spark, folder))
    num_subfolders = df.count() // _FILES_PER_FOLDER + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        temp_path = f"{root}/_draft-{uuid4().hex}"
        created_dirs = set()
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                parent = f"{root}/{zlib.crc32(name.encode()) % num_subfolders:04d}"
                if parent not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                fs.move(temp_path, f"{parent}/text-{quote(name, safe='')}.txt")
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = df.select(
        col(key_col).cast("string").alias("name"), col(content_col).alias("content")
    )
    counts_df = files_df.where(F.col("content").isNotNull()).mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def file_key(path: Column | str) -> Column:
    """Extract the key, as a string, from the URI of a file written by :func:`write_text_files`."""
    encoded_key = regexp_extract(
        substring_index(col(path), "/", -1), r"^text-(.*)\.txt$", 1
    )
    # Decode twice: the key is percent-encoded in the file name, and again in the URI.
    return url_decode(url_decode(encoded_key))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all non-hidden files under a folder, as ``(path, line_no, line_text)``.

    LF is the only line terminator, a trailing LF does not add an empty line, and a leading
    byte-order mark is dropped. Files ending in ``.gz``, ``.bz2``, ``.lz4`` or ``.zst`` are
    decompressed as a single stream. Other files are divided into splits whose line feeds are
    counted first, so each task knows its starting line number without shuffling any lines.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    root_uri = filesystem.arrow_uri(filesystem.qualify_path(spark, path))
    files_df = checkpoint_to_parquet(_list_files(spark, root_uri), "files")
    size = F.col("size")
    split_bytes = limits.SPLIT_BYTES.of(spark)
    is_splittable = ~F.col("name").rlike(_COMPRESSED)
    cost_bytes, max_splittable_size = files_df.agg(
        F.sum(size + _FILE_OPEN_COST_BYTES), F.max(when(is_splittable, size))
    ).first()
    num_tasks = estimate_task_count(spark, cost_bytes or 0, _BYTES_PER_TASK)

    start_offsets = sequence(
        lit(0), when(is_splittable, size - 1).otherwise(0), lit(split_bytes)
    )
    splits_df = files_df.where(size > 0).withColumn("start", explode(start_offsets))
    stop_offset = when(is_splittable, least(F.col("start") + split_bytes, size))
    splits_df = splits_df.withColumns({"stop": stop_offset, "feeds": lit(0)})
    if (max_splittable_size or 0) > split_bytes:
        counts_df = _count_line_feeds(
            splits_df.repartition(num_tasks, "name", "start"), root_uri
        )
        running_total = F.sum("feeds").over(Window.partitionBy("name").orderBy("start"))
        splits_df = counts_df.withColumn("feeds", running_total - F.col("feeds"))
    lines_df = _read_splits(splits_df.repartition(num_tasks, "name", "start"), root_uri)
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def _list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """List files as ``(name, size)``, scanning the root in one task and subfolders in parallel."""

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(fs: FileSystem, path: str) -> Iterator[tuple[str, int | None]]:
            path_info = fs.get_file_info(path)
            for entry in (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path))
            ):
                if entry is not path_info and entry.base_name.startswith(("_", ".")):
                    continue
                if recursive and not entry.is_file:
                    yield from list_entries(fs, entry.path)
                else:
                    yield entry.path, entry.size

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(root_uri)
            for batch in batches:
                yield batch.drop_null()
                for path in batch["name"].filter(batch["size"].is_null()).to_pylist():
                    if entries := list(list_entries(fs, path or root)):
                        yield pa.record_batch(
                            list(map(list, zip(*entries))), schema=batch.schema
                        )

        return entries_df.mapInArrow(expand_partition, entries_df.schema)

    root_df = spark.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS name", "bigint(NULL) AS size"
    )
    return expand_folders(
        expand_folders(root_df, False).repartition(shuffle_partitions(spark), "name"),
        True,
    )


def _count_line_feeds(splits_df: DataFrame, root_uri: str) -> DataFrame:
    """Set ``feeds`` to each split's line feed count, or to 0 for the last split of a file."""

    def count_in_split(
        fs: FileSystem, name: str, size: int, start: int, stop: int | None
    ) -> int:
        if stop is None or stop >= size:
            return 0
        with fs.open_input_file(name) as file:
            return file.read_at(stop - start, start).count(b"\n")

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for batch in batches:
            line_feed_counts = [
                count_in_split(fs, **split) for split in batch.to_pylist()
            ]
            yield batch.append_column("feeds", pa.array(line_feed_counts, pa.int64()))

    ranges_df = splits_df.select("name", "size", "start", "stop")
    return ranges_df.mapInArrow(
        count_in_partition, f"{ranges_df.schema.toDDL()}, feeds bigint"
    )


def _read_splits(splits_df: DataFrame, root_uri: str) -> DataFrame:
    """Read and number the lines of each split.

    A line belongs to the split that contains the preceding line feed. ``feeds`` is the number of
    line feeds in the file before the split.
    """

    def read_blocks(
        fs: FileSystem, path: str, start: int, stop: int | None
    ) -> Iterator[bytes]:
        source = (
            fs.open_input_stream(path) if stop is None else fs.open_input_file(path)
        )
        with io.BufferedReader(source) as stream:
            if start:
                stream.seek(start)
                if not stream.readline(stop - start).endswith(b"\n"):
                    return
            if stop is not None:
                yield stream.read(stop - stream.tell()) + stream.readline()
            while stop is None and (
                block := stream.read(_BATCH_BYTES) + stream.readline()
            ):
                yield block

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, start, stop, prior_line_feeds in zip(*batch.to_pydict().values()):
                uri = root_uri + quote(path[len(root) :])
                line_no = prior_line_feeds + (2 if start else 1)
                for block in read_blocks(fs, path, start, stop):
                    if line_no == 1:
                        block = block.removeprefix(BYTE_ORDER_MARK.encode())
                    if block:
                        lines = block.removesuffix(b"\n").split(b"\n")
                        line_numbers = line_no + np.arange(len(lines))
                        line_no += len(lines)
                        columns = [pa.repeat(uri, len(lines)), line_numbers, lines]
                        yield pa.record_batch(columns, ["path", "line_no", "line_text"])

    ranges_df = splits_df.select("name", "start", "stop", "feeds")
    return ranges_df.mapInArrow(
        read_partition, "path string, line_no bigint, line_text binary"
    )
