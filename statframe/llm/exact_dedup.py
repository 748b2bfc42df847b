"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's 64-bit key select a directory slot, which points to a bucket of Parquet
files. An overfull bucket is split on its next bit, doubling the directory if it needs more depth.
Each bucket, and so each key range, is processed by one task, which compares full texts and resolves
hash collisions by chaining. A batch rewrites only the affected buckets and is committed when its
directory is written. Rows are processed only by built-in Spark functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from statframe.llm.corpus import apply_dedup_decisions, text_or_empty
from statframe.llm.ordering import materialize_with_row_ids
from statframe.operators.joins import join_null_safe
from statframe.sources.filesystem import list_names, write_file_atomically
from statframe.sources.workspace import (
    unique_name,
    checkpoint_to_parquet,
    working_folder,
)

# The directory is collected and broadcast, so cap it at 2**20 slots. Beyond that, buckets grow.
_MAX_DEPTH = 20
# The hot-key threshold scales so that at most this many keys exceed it, bounding the broadcast.
_MAX_HOT_KEYS = 1 << 16
_ENTRY_OVERHEAD_BYTES = 64
_SLOT_SCHEMA = "slot bigint, bucket int, batch string"
_ENTRY_SCHEMA = "key bigint, link int, text string, text_sha256 string, keep_id bigint, group_size bigint"


def normalised_text(column: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as empty."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return regexp_replace(text_or_empty(column), r"[\x09-\x0D]\s*| \s+", " ")


@dataclass
class BucketDirectory:
    """Mapping of slots to buckets, and of non-empty buckets to the batch that last wrote them.

    A bucket id is a 1 bit followed by the bit prefix shared by the bucket's keys.
    """

    slots: list[int] = field(default_factory=lambda: [1])
    batches: dict[int, str] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int, times: int = 1) -> None:
        """Recursively split a bucket on the next key bit, up to ``times`` levels deep."""
        local_depth = bucket.bit_length() - 1
        if times < 1 or local_depth == _MAX_DEPTH:
            return
        if local_depth == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
        half = 1 << (self.depth - local_depth - 1)
        start = (bucket - (1 << local_depth)) * 2 * half
        self.slots[start : start + 2 * half] = [2 * bucket] * half + [
            2 * bucket + 1
        ] * half
        self.split(2 * bucket, times - 1)
        self.split(2 * bucket + 1, times - 1)

    def as_json_lines(self) -> str:
        """Serialise the directory as JSON Lines, one record per slot."""
        return "\n".join(
            json.dumps(
                {"slot": slot, "bucket": bucket, "batch": self.batches.get(bucket)}
            )
            for slot, bucket in enumerate(self.slots)
        )


@dataclass(frozen=True)
class HashIndex:
    """An incremental index of distinct texts, persisted in ``folder``.

    A bucket is overfull when it holds more than ``bucket_bytes`` of text. Lowering ``key_bits``
    lengthens collision chains but does not affect results.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 32 << 20
    key_bits: int = 64

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch, and return :func:`exact_duplicates` for its rows.

        ``keep_id`` and ``group_size`` cover all batches so far. An interrupted batch leaves the
        index unchanged. If two batches run concurrently, the second raises ``FileExistsError``.
        """
        version = len(self._versions())
        directory = self.directory(version)
        texts = docs.select(
            col("doc_id").cast("bigint"), normalised_text().alias("text")
        )
        texts = texts.withColumn("key", shiftleft(xxhash64("text"), 64 - self.key_bits))
        sha256 = sha2("text", 256).alias("text_sha256")
        rows = materialize_with_row_ids(
            texts.select("doc_id", "key", sha256, _entry_bytes()), "keys"
        )

        existing = self._take_touched(directory, rows)
        sizes = rows.select("key", "bytes").union(
            existing.select("key", _entry_bytes())
        )
        key_stats = sizes.groupBy("key").agg(
            F.max("bytes").alias("bytes"), count("*").alias("rows")
        )
        key_stats = checkpoint_to_parquet(key_stats, "loads")
        buckets = self._split_overfull(directory, key_stats)

        batch = unique_name("batch")
        directory.batches.update(dict.fromkeys(buckets, batch))
        incoming = texts.select("key", "text", col("doc_id").alias("keep_id"))
        incoming = self._reduce_hot_keys(
            incoming.withColumn("group_size", lit(1)), key_stats
        )
        self._write_buckets(
            directory, batch, incoming.unionByName(existing.select(incoming.columns))
        )
        write_file_atomically(
            self.spark, self._directory_path(version + 1), directory.as_json_lines()
        )
        return _build_dedup_decisions(
            rows, self._read_buckets(dict.fromkeys(buckets, batch))
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text. ``link`` is its 1-based position in its key's chain."""
        return self._read_buckets(self.directory().batches)

    def directory(self, version: int | None = None) -> BucketDirectory:
        """Load the directory as of ``version`` committed batches, defaulting to the latest."""
        version = len(self._versions()) if version is None else version
        if not version:
            return BucketDirectory()
        slots = sorted(
            self.spark.read.json(self._directory_path(version), _SLOT_SCHEMA).collect()
        )
        batches = {slot.bucket: slot.batch for slot in slots if slot.batch}
        return BucketDirectory([slot.bucket for slot in slots], batches)

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]

    def _directory_path(self, version: int) -> str:
        return f"{self.folder}/directory-{version:08}.json"

    def _read_buckets(self, batches: dict[int, str]) -> DataFrame:
        paths = [
            f"{self.folder}/{batch}/bucket={bucket}"
            for bucket, batch in batches.items()
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def _slots(self, directory: BucketDirectory) -> DataFrame:
        path = f"{working_folder(self.spark, 'directory')}.json"
        write_file_atomically(self.spark, path, directory.as_json_lines())
        return self.spark.read.json(path, _SLOT_SCHEMA)

    def _take_touched(self, directory: BucketDirectory, rows: DataFrame) -> DataFrame:
        """Read the buckets that receive new rows and remove them from ``directory.batches``."""
        affected = set()
        if directory.batches:
            bucketed = _assign_buckets(rows, self._slots(directory), directory.depth)
            affected = {
                row.bucket for row in bucketed.select("bucket").distinct().collect()
            }
        non_empty = affected & directory.batches.keys()
        return self._read_buckets(
            {bucket: directory.batches.pop(bucket) for bucket in non_empty}
        )

    def _split_overfull(
        self, directory: BucketDirectory, key_stats: DataFrame
    ) -> list[int]:
        """Split buckets until none is overfull, and return the ids of those that receive entries.

        A bucket's size excludes its largest text, since splitting cannot shrink a single entry.
        """
        splittable_bytes = F.sum("bytes") - F.max("bytes")
        while True:
            bucketed = _assign_buckets(
                key_stats, self._slots(directory), directory.depth
            )
            bucket_sizes = bucketed.groupBy("bucket").agg(splittable_bytes).collect()
            previous_slots = list(directory.slots)
            for bucket, size in bucket_sizes:
                if size > self.bucket_bytes:
                    directory.split(bucket, ceil(log2(size / self.bucket_bytes)))
            if directory.slots == previous_slots:
                return [row.bucket for row in bucket_sizes]

    def _reduce_hot_keys(self, incoming: DataFrame, key_stats: DataFrame) -> DataFrame:
        """Pre-aggregate heavily duplicated texts to one row each to avoid partition skew."""
        duplicate_bytes = (col("rows") - 1) * col("bytes")
        total_duplicate_bytes = key_stats.agg(F.sum(duplicate_bytes)).first()[0] or 0
        threshold = max(total_duplicate_bytes / _MAX_HOT_KEYS, self.bucket_bytes / 16)
        hot_keys = broadcast(key_stats.where(duplicate_bytes > threshold).select("key"))
        if hot_keys.isEmpty():
            return incoming
        aggregated = _merge_duplicate_entries(incoming.join(hot_keys, "key", "semi"))
        return incoming.join(hot_keys, "key", "anti").unionByName(aggregated)

    def _write_buckets(
        self, directory: BucketDirectory, batch: str, entries: DataFrame
    ) -> None:
        partition_id = dense_rank().over(Window.orderBy("bucket")) - 1
        slots = (
            self._slots(directory)
            .where(col("batch") == batch)
            .withColumn("owner", partition_id)
        )
        num_partitions = max(list(directory.batches.values()).count(batch), 1)
        partitioned = _assign_buckets(entries, slots, directory.depth).repartitionById(
            num_partitions, col("owner")
        )
        chain_position = row_number().over(
            Window.partitionBy("bucket", "owner", "key").orderBy("text")
        )
        merged = _merge_duplicate_entries(partitioned, "bucket", "owner").withColumns(
            {"link": chain_position, "text_sha256": sha2("text", 256)}
        )
        writer = merged.drop("owner").write.partitionBy("bucket")
        writer.parquet(f"{self.folder}/{batch}", compression="zstd")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Rows are duplicates if their :func:`normalised_text` matches, so null equals empty. Each group
    keeps the row with the smallest integer ``doc_id``, with null ids ordered last. Exactly one row
    per group is kept, even if that row appears more than once. Texts are compared in full, other
    columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    return HashIndex(spark, working_folder(spark, "hash_index")).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all columns unchanged."""
    return apply_dedup_decisions(
        docs, sha2(normalised_text(), 256), exact_duplicates(docs)
    )


def _entry_bytes() -> Column:
    return (octet_length("text").cast("bigint") + _ENTRY_OVERHEAD_BYTES).alias("bytes")


def _assign_buckets(df: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    slot = shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth)
    return df.withColumn("slot", slot).join(broadcast(slots), "slot")


def _merge_duplicate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "key", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _build_dedup_decisions(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag the rows to keep, joining on key and digest to avoid rereading or shuffling texts."""
    key_cols = ["doc_id", "text_sha256"]
    row_counts = rows.groupBy(*key_cols).agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    with_counts = join_null_safe(rows, row_counts.where("n > 1"), key_cols, "left")
    is_first = coalesce(col("serial") == col("first"), lit(True))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & is_first
    joined = with_counts.join(entries, ["key", "text_sha256"])
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
